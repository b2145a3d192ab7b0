"""Document fingerprints: a Merkle tree over sections and paragraphs.

A paragraph (line) is a leaf, consecutive paragraphs form sections, and the
root is the hash of the section hashes.  Equal texts have equal fingerprints,
different roots mean different texts, and comparing two trees from the top
skips every branch that agrees and ends at the paragraphs that were edited.
Each leaf also carries short tags of its clauses, so that an edit inside one
long paragraph counts for the clauses it touched and not for the whole leaf.

A section ends after a blank line or after a paragraph whose own hash says so
(one in eight), never after a fixed number of paragraphs: an inserted paragraph
then changes one section and leaves the others as they were.

Format: the root in 32 hex digits, then per section ``/`` and 11 characters of
hash, then per paragraph ``.``, 11 characters of hash and 4 per clause.

A null text counts as empty.  An empty text has a root and no branches.
"""

from __future__ import annotations

import re
from base64 import urlsafe_b64encode
from collections import Counter
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType

ROOT, NODE, TAG = 32, 11, 4
# Up to 32 characters, cut behind punctuation where there is any.
CLAUSE = re.compile(r"[^,.;:!?]{1,32}[,.;:!?]*\s*|[,.;:!?]+\s*")


def _node(content: bytes) -> str:
    return urlsafe_b64encode(blake2b(content, digest_size=8).digest())[:NODE].decode()


def merkle_fingerprint(text: str | None) -> str:
    """The fingerprint of one text."""
    sections, leaves = [], []

    def close() -> None:
        if leaves:
            sections.append(f"/{_node(''.join(x[1:1 + NODE] for x in leaves).encode())}" + "".join(leaves))
            leaves.clear()

    # Every paragraph keeps its line feed, so that texts that differ only there differ.
    for paragraph in re.findall(r"[^\n]*\n|[^\n]+", text or ""):
        whole = paragraph.encode("utf-8", "surrogatepass")
        tags = np.array([crc32(c.encode("utf-8", "surrogatepass")) for c in CLAUSE.findall(paragraph)], "<u4")
        short = urlsafe_b64encode(tags.view(np.uint8).reshape(-1, 4)[:, :3].tobytes()).decode()
        leaf = _node(whole)
        leaves.append(f".{leaf}{short}")
        if not paragraph.strip() or crc32(whole) % 8 == 0:
            close()
    close()
    nodes = "".join(s[1:1 + NODE] for s in sections)
    return blake2b(nodes.encode(), digest_size=ROOT // 2).hexdigest() + "".join(sections)


def _tags(leaf: str) -> list[str]:
    return [leaf[i:i + TAG] for i in range(NODE, len(leaf), TAG)]


def _weight(leaf: str) -> int:
    return max(1, (len(leaf) - NODE) // TAG)


def _unmatched(a: list[str], b: list[str]) -> tuple[list[str], list[str]]:
    """The branches of each side that the other side lacks, told apart by their hash."""
    left, right = Counter(x[:NODE] for x in a), Counter(x[:NODE] for x in b)
    extra_a, extra_b = left - right, right - left

    def rest(branches: list[str], extra: Counter) -> list[str]:
        found = []
        for x in reversed(branches):
            if extra[x[:NODE]] > 0:
                extra[x[:NODE]] -= 1
                found.append(x)
        return found[::-1]

    return rest(a, extra_a), rest(b, extra_b)


def tree_likeness(a: str, b: str) -> float:
    """Share of clauses that two fingerprints have in common (0 to 1; 1 exactly for equal fingerprints)."""
    if a == b:
        return 1.0
    total = sum(_weight(leaf) for x in (a, b) for s in x[ROOT:].split("/")[1:] for leaf in s.split(".")[1:])
    rest_a, rest_b = _unmatched(a[ROOT:].split("/")[1:], b[ROOT:].split("/")[1:])
    rest_a, rest_b = _unmatched([x for s in rest_a for x in s.split(".")[1:]],
                                [x for s in rest_b for x in s.split(".")[1:]])
    tags_a, tags_b = (Counter(t for leaf in side for t in _tags(leaf)) for side in (rest_a, rest_b))
    differing = sum(_weight(leaf) for leaf in rest_a + rest_b) - 2 * sum((tags_a & tags_b).values())
    return min(1 - differing / total, 1 - 1e-9) if total else 0.0


def edited_paragraphs(a: str, b: str) -> list[int]:
    """Positions (from 0) of the paragraphs of ``b`` that ``a`` lacks."""
    if a[:ROOT] == b[:ROOT]:
        return []
    known = Counter(leaf[:NODE] for s in a[ROOT:].split("/")[1:] for leaf in s.split(".")[1:])
    found = []
    for i, leaf in enumerate(x for s in b[ROOT:].split("/")[1:] for x in s.split(".")[1:]):
        if known[leaf[:NODE]] > 0:
            known[leaf[:NODE]] -= 1
        else:
            found.append(i)
    return found


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Column function: the fingerprint of a text column."""
    return text.map(merkle_fingerprint)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column function: ``tree_likeness`` of two fingerprint columns."""
    return pd.Series([tree_likeness(x, y) for x, y in zip(a, b)], dtype="float64")


@F.pandas_udf(ArrayType(IntegerType()))
def edits(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column function: ``edited_paragraphs`` of two fingerprint columns."""
    return pd.Series([edited_paragraphs(x, y) for x, y in zip(a, b)], dtype="object")
