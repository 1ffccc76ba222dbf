"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves of a few hundred characters, at places where the
tokenizer parts it anyway.  A binary tree over them keeps the sums of
characters and tokens.  An edit is located by the character sums.  Only the
leaves it touches are encoded again, with the one before or after if the
text can no longer be cut between them, and the sums on the way to the root
are updated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.llm.encoding import Encoder, encoder

LEAF_CHARS = 256
AFTER_SPACE = re.compile("(?<=[ \t\n])")
#: Byte-level tokenizers keep a space with the word behind it, and never join it to the one before.
BEFORE_SPACE = re.compile(r"(?<=\w)(?= \w)")
NOWHERE = re.compile(r"(?!)")


@lru_cache(maxsize=1)
def cuts(encode: Encoder) -> re.Pattern[str]:
    """Where a text can be cut so that its parts have the same tokens alone as together."""
    if encode.by_word:
        return AFTER_SPACE
    parts = ["It's 42", " red-hot things", " Ab  c1\n\nde", " f.", " ghi"]
    alone = [encode.encode(part) for part in parts]
    return BEFORE_SPACE if encode.encode("".join(parts)) == b"".join(alone) else NOWHERE


class TokenTree:
    """Sums of characters and tokens; node 1 is the root, nodes 2i and 2i + 1 are below node i."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, encode: Encoder) -> TokenTree:
        leaves, at, cut = [], 0, cuts(encode)
        while at < len(text):
            end = cut.search(text, at + LEAF_CHARS)
            leaves.append(text[at : end.start() if end else len(text)])
            at += len(leaves[-1])
        size = 1 << max(0, len(leaves) - 1).bit_length()
        tree = cls([0] * 2 * size, [0] * 2 * size)
        for i, leaf in enumerate(leaves, size):
            tree.chars[i], tree.tokens[i] = len(leaf), encode.count(leaf)
        for i in range(size - 1, 0, -1):
            tree._sum(i)
        return tree

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character (the last one, for the text's end), and where it starts."""
        i, start = 1, 0
        while i < len(self.chars) // 2:
            i *= 2
            if char >= start + self.chars[i] and self.chars[i + 1]:
                start += self.chars[i]
                i += 1
        return i, start

    def _set(self, i: int, chars: int, tokens: int) -> None:
        self.chars[i], self.tokens[i] = chars, tokens
        while i := i // 2:
            self._sum(i)

    def edit(self, text: str, start: int, length: int, new: str, encode: Encoder) -> tuple[str, int]:
        """Replace ``length`` characters of ``text``; returns the new text and how many characters were encoded."""
        start = min(max(start, 0), len(text))
        length = min(max(length, 0), len(text) - start)
        first, left = self._leaf_at(start)
        last, right = self._leaf_at(start + length)
        right += self.chars[last] + len(new) - length
        text, cut = text[:start] + new + text[start + length :], cuts(encode)
        while 0 < left < len(text) and not cut.match(text, left):
            first -= 1
            left -= self.chars[first]
        while right < len(text) and (right == left or not cut.match(text, right)):
            last += 1
            right += self.chars[last]
        for i in range(first + 1, last + 1):
            self._set(i, 0, 0)
        self._set(first, right - left, encode.count(text[left:right]))
        return text, right - left


TREE = "chars array<int>, tokens array<int>"


def with_token_trees(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with the column ``tree`` (sums of characters and tokens), replacing one of that name.

    Null and empty texts have a tree without tokens.  Keep the table, and
    counts can follow later edits.
    """
    kept = docs.select(F.struct(*[c for c in docs.columns if c != "tree"]).alias("doc"))
    rows = kept.select("doc", F.col("doc.text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            trees = [TokenTree.of(t.as_py() or "", encode) for t in batch.column("text")]
            lists = pa.list_(pa.int32())
            tree = pa.StructArray.from_arrays(
                [pa.array([t.chars for t in trees], lists), pa.array([t.tokens for t in trees], lists)], ["chars", "tokens"]
            )
            yield pa.RecordBatch.from_arrays([batch.column("doc"), tree], ["doc", "tree"])

    schema = kept.withColumn("tree", F.lit(None).cast(f"struct<{TREE.replace(' ', ':').replace(',:', ',')}>")).schema
    return rows.mapInArrow(run, schema).select("doc.*", "tree")


def apply_edits(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply each row's ``edits`` to its text and token tree.

    ``docs`` holds ``doc_id``, ``text``, ``tree`` and ``edits``, an array of
    ``(start, length, replacement)`` that are applied in turn, each to the text
    as the one before left it.  Places outside the text count as its nearest
    end; a null replacement deletes.  Returns ``(doc_id, text, tree,
    n_tokens_before, n_tokens, encoded_chars)``.  Without edits a row stays as
    it is, a null text becoming an empty one.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), "tree", "edits")
    counts = ["n_tokens_before", "n_tokens", "encoded_chars"]
    schema = rows.select("doc_id", "text", "tree", *(F.lit(0).cast("bigint").alias(c) for c in counts)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                tree, text, encoded = TokenTree(**row["tree"]), row["text"], 0
                before = tree.tokens[1]
                for e in row["edits"] or ():
                    text, n = tree.edit(text, e["start"], e["length"], e["replacement"] or "", encode)
                    encoded += n
                out.append((row["doc_id"], text, {"chars": tree.chars, "tokens": tree.tokens}, before, tree.tokens[1], encoded))
            columns = zip(*out, strict=True) if out else [[]] * len(schema)
            types = [*batch.schema.types[:3], *[pa.int64()] * 3]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

    return rows.mapInArrow(run, schema)
