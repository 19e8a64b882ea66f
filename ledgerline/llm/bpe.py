"""Byte-pair encoding and decoding of documents with an existing byte-level vocabulary.

The last token of an encoded string depends only on its last bytes and on the last token
of the part before them: of all vocabulary entries that end the string, exactly one may
follow that earlier token. So every prefix of a word has one state, its last token. A
task puts its distinct words in the order of a trie's depth-first walk and keeps the
states along the current path. A prefix that several words share is encoded once.
"""

from __future__ import annotations

import json
import sys
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import slices

#: How the vocabulary's authors split a text into words, which tokens do not cross.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Words whose encoding a task remembers at a time.
REMEMBERED_WORDS = 200_000


def _byte_of_letter() -> dict[str, int]:
    """The vocabulary file writes each byte as a printable letter: visible Latin-1
    characters stand for themselves, the others for letters from U+0100 on, in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class Endings(dict):
    """Lengths of the tokens that can end a string whose last four bytes are the key,
    longest first. A shorter key is a whole string."""

    def __init__(self, tokens: Iterable[bytes]):
        sizes: dict[bytes, set[int]] = defaultdict(set)
        for token in tokens:
            sizes[token[-4:]].add(len(token))
        self.sizes = sizes

    def __missing__(self, end: bytes) -> list[int]:
        found = set().union(*(self.sizes.get(end[k:], ()) for k in range(len(end))))
        self[end] = sorted(found, reverse=True)
        return self[end]


class Encoder:
    """Encodes and decodes texts as the vocabulary file ``definition`` (JSON) says."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        byte = _byte_of_letter()
        raw = {name: bytes(byte[c] for c in name) for name in parsed["model"]["vocab"]}
        self.id_of = {raw[name]: number for name, number in parsed["model"]["vocab"].items()}
        self.special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        self.text_of = {number: token for token, number in self.id_of.items()}
        self.text_of |= {number: text.encode() for text, number in self.special.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"])
        self.rank = {(raw[a], raw[b]): k for k, (a, b) in enumerate(pairs)}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        # For each usable token, the tokens before it that were tried, and whether it may follow.
        self.follows: dict[bytes, dict[bytes, bool]] = {t: {} for t in self.id_of if self.merge(t) == [t]}
        self.endings = Endings(self.follows)
        self.edges: dict[tuple[bytes, bool], list[tuple[bytes, int]]] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, text: bytes) -> list[bytes]:
        """Encode a short string by the definition: join the pair of best rank, again and again."""
        parts = [text[k : k + 1] for k in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.rank.get(pair, sys.maxsize), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == sys.maxsize:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: bytes, left: bool) -> list[tuple[bytes, int]]:
        """Parts that stand at one end of ``token`` while it is being built, each with the
        rank of the merge that takes it up (the token itself: none does)."""
        if (known := self.edges.get((token, left))) is None:
            parts = [token[k : k + 1] for k in range(len(token))]
            known, end = [], 0 if left else -1
            while len(parts) > 1:
                rank, at = min((self.rank.get(pair, sys.maxsize), k) for k, pair in enumerate(zip(parts, parts[1:])))
                if at == (0 if left else len(parts) - 2):
                    known.append((parts[end], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = self.edges[token, left] = [*known, (token, sys.maxsize)]
        return known

    def may_follow(self, before: bytes, token: bytes) -> bool:
        """Whether the two tokens stay as they are when their texts are encoded together.

        Merges happen in the order of their ranks, and equal ones from left to right. So a
        merge across the border wins if neither part at the border is taken up before it.
        """
        rank = self.rank.get
        return not any(
            (across := rank((a, b), sys.maxsize)) < until_a and across <= until_b and across < sys.maxsize
            for a, until_a in self.edge(before, left=False)
            for b, until_b in self.edge(token, left=True)
        )

    def encode_words(self, words: Iterable[str]) -> None:
        """Encode distinct words along their trie and remember their ids."""
        follows, endings, id_of = self.follows, self.endings, self.id_of
        before, last = b"", [b""]
        for word, name in sorted([(name.encode(), name) for name in words]):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for size in endings[word[max(0, end - 4) : end]]:
                    if size <= end and (tried := follows.get(token := word[end - size : end])) is not None:
                        if (fits := tried.get(left := last[end - size])) is None:
                            fits = tried[left] = not left or self.may_follow(left, token)
                        if fits:
                            last.append(token)
                            break
            ids, at = [], len(word)
            while at:
                ids.append(id_of[last[at]])
                at -= len(last[at])
            self.known[name] = pack(f"<{len(ids)}I", *reversed(ids))
            before = word

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        split = []
        for text in texts:
            parts, at = [], 0
            for found in self.specials.finditer(text) if "<" in text or "[" in text else ():
                parts += [WORD.findall(text[at : found.start()]), found[0]]
                at = found.end()
            split.append([*parts, WORD.findall(text[at:] if at else text)])
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = {word for parts in split for part in parts if isinstance(part, list) for word in part if word not in self.known}
        self.encode_words(new)
        known = self.known.__getitem__
        return [
            b"".join(self.special[p].to_bytes(4, "little") if isinstance(p, str) else b"".join(map(known, p)) for p in parts)
            for parts in split
        ]

    def decode(self, ids: bytes) -> str:
        """Text of encoded ids, special tokens included."""
        numbers = array("I", ids)
        if sys.byteorder == "big":
            numbers.byteswap()
        return b"".join(map(self.text_of.__getitem__, numbers)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def encode_documents(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode whole texts and decode them again.

    ``vocabulary_file`` is a byte-level BPE definition in JSON, read where the job is
    started and sent to the tasks. Returns one row per input row with ``doc_id``,
    ``n_tokens``, ``token_ids`` (binary: one little-endian unsigned 32-bit integer per
    token) and ``decoded`` (the text that the ids give). Null texts count as empty and have
    no tokens. Special tokens written out in a text become those tokens. Rows may repeat,
    ``doc_id`` may be null, and other columns are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for part in slices(batch):
                ids = encoder.encode(part.column("text").to_pylist())
                columns = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_tokens", "token_ids", "decoded"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, token_ids binary, decoded string")
