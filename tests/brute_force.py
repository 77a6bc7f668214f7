"""Brute-force reference implementations for verifying results that have no reference SQL."""

import re
import unicodedata
from collections import defaultdict
from itertools import combinations
from urllib.parse import unquote_plus


def trim(text: str) -> str:
    whitespace = [
        c for c in text if c in "\t\n\v\f\r\ufeff" or unicodedata.category(c)[0] == "Z"
    ]
    return text.strip("".join(whitespace))


def lower_ascii(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def normalize_domain(domain: str | None) -> str:
    return lower_ascii(domain or "").rstrip(".")


def rule_matches_host(rule: str, host: str) -> bool:
    rule = normalize_domain(rule)
    host = normalize_domain(host)
    return bool(rule) and (host == rule or host.endswith("." + rule))


def parse_published_entries(lines) -> dict[str, set[str]]:
    entries_by_list = defaultdict(set)
    for list_name, _, line in lines:
        if trim(line) and not trim(line).startswith("#"):
            entries_by_list[list_name].add(trim(line))
    return entries_by_list


def parse_requested_names(url: str) -> list[str]:
    for param in url.partition("#")[0].partition("?")[2].split("&"):
        key, _, value = param.partition("=")
        if unquote_plus(key) == "lists":
            return list(
                dict.fromkeys(filter(None, map(trim, unquote_plus(value).split(","))))
            )
    return []


def validate_feed(body: str) -> tuple[str, list[str]]:
    text = body.replace("\r", "")
    tokens = {
        re.sub("(?s)#.*", "", line).strip(" \t\v\f") for line in text.split("\n")
    } - {""}
    categories = {unicodedata.category(c) for c in "".join(tokens) if c not in "._-"}
    if not text:
        return "empty", []
    if any(category[0] not in "LM" and category != "Nd" for category in categories):
        return "invalid_syntax", []
    return "ok" if tokens else "no_domains", sorted(tokens)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def connected_components(edges) -> dict:
    """Map each node to the set of nodes in its connected component, ignoring self-loops."""
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return components


def one_edit_components(texts) -> dict[str, set[str]]:
    return connected_components(
        pair for pair in combinations(texts, 2) if edit_distance(*pair) == 1
    )
