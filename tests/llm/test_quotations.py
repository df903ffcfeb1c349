"""Quotations of any length. All texts are made up for the tests."""

from __future__ import annotations

from sylva.llm import toxicity


def test_quotations_are_paired_from_the_start_of_the_line():
    long = "word " * 60
    for text, quoted in ((f'"{long}" blockhead "{long}"', False), (f'"{long} blockhead {long}"', True), (f"“{long} blockhead {long}”", True), (f'"{long}\nblockhead"', False), ("„blockhead“", True), ("“one” blockhead “two”", False)):
        at = text.index("blockhead")
        assert toxicity.is_quoted(text, at, at + 9) == quoted, text[:20]
