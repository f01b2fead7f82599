"""The mention graph between people against plain Python over the same rows."""

import os
from collections import defaultdict

import pytest

from graphloom.functions.handles import plain_common_form


def plain_graph(rows):
    posts, times = defaultdict(set), defaultdict(list)
    for post, src, dst, at in rows:
        if src is None or dst is None:
            continue
        pair = plain_common_form(src), plain_common_form(dst)
        if all(pair):
            posts[pair].add(post)
            times[pair].append(at)
    return {(*pair, len(posts[pair]), min(times[pair]), max(times[pair])) for pair in posts}


def test_common_form():
    assert plain_common_form("\u3000@Zoe\u0308 \n") == "@zo\u00eb" != plain_common_form("@zoe")
    assert plain_common_form("A  B") == "a  b"
    assert plain_common_form(" \u00a0") == ""
    assert plain_common_form("\x1f@a") == "\x1f@a"  # a separator, but not white space
