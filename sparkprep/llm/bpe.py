"""Byte-pair encoding by backtracking, and decoding through an offset table.

One Aho-Corasick pass over a word lists every vocabulary token in it.  The encoder takes the longest
token at each position that may follow the previous one, and backs up where none fits.  Two tokens
may stand side by side if no merge across their boundary would have happened before both were
complete, so the result is exactly what applying the merges one by one gives, in linear time.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.workers import returns_memory
from sparkprep.sources.tables import read_table

CACHE_WORDS = 250_000
CHUNK_ROWS = 1_000
WORD_END = "\ue000"
NEVER = 1 << 60
SPACE = re.compile(r"[^\S\x1c-\x1f]+")
INFORMATION_SEPARATORS = "\x1c\x1d\x1e\x1f"


class PairTable(dict):
    """Which tokens may stand side by side, worked out when a pair first comes up."""

    def __init__(self, rule: Callable[[int, int], bool]):
        super().__init__()
        self.rule = rule

    def __missing__(self, pair: tuple[int, int]) -> bool:
        value = self[pair] = self.rule(*pair)
        return value


class BpeCodec:
    """Encoder and decoder of one tokenizer definition (the JSON text of the tokenizers library)."""

    def __init__(self, definition: str):
        import ahocorasick
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        self.library = Tokenizer.from_str(definition)  # for normalizing and splitting into words
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self.suffix = WORD_END if suffix else ""
        inner = lambda token: token[:-len(suffix)] + WORD_END if suffix and token.endswith(suffix) else token
        vocab = spec["model"]["vocab"]
        self.born, self.parts, self.merge_at = {}, {}, {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            token = vocab[left + right]
            self.merge_at[vocab[left], vocab[right]] = rank
            self.born[token], self.parts[token] = rank, (vocab[left], vocab[right])
        self.matcher = ahocorasick.Automaton()
        numbers = {inner(token): number for token, number in vocab.items()}
        self.size, self.shorter = [0] * (1 + max(vocab.values())), [-1] * (1 + max(vocab.values()))
        for token, number in numbers.items():
            self.matcher.add_word(token, number)
            self.size[number] = len(token)
            self.shorter[number] = next((numbers[token[:n]] for n in range(len(token) - 1, 0, -1)
                                         if token[:n] in numbers), -1)
        self.matcher.make_automaton()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") \
            if self.special else None
        self.fits = PairTable(self.may_follow)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Offset table: token i is text[offsets[i]:offsets[i + 1]], a separating space included.
        strings = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, number in [*vocab.items(), *self.special.items()]:
            strings[number] = token.encode() + b" "
        self.token_text = np.frombuffer(b"".join(strings), np.uint8)
        self.offsets = np.cumsum([0, *map(len, strings)])

    def may_follow(self, left: int, right: int) -> bool:
        """Whether no merge takes place across the boundary of two neighbouring tokens.

        Undoes the merges of both tokens, latest first, so that each pair of symbols that ever stood
        at the boundary is looked at once.
        """
        born, gone_left, gone_right = self.born, NEVER, NEVER
        while True:
            # Equal merges go from left to right: the left token's own one wins, the right one's waits.
            rank = self.merge_at.get((left, right), NEVER)
            if rank < gone_left and rank <= gone_right:
                return False
            made_left, made_right = born.get(left, -1), born.get(right, -1)
            if made_left > made_right:
                left, gone_left = self.parts[left][1], made_left
            elif made_right >= 0:
                right, gone_right = self.parts[right][0], made_right
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """Tokens of one word in the vocabulary's byte alphabet."""
        word += self.suffix
        longest, size, shorter, fits = [-1] * len(word), self.size, self.shorter, self.fits
        for end, token in self.matcher.iter(word):  # at each start, the longest match comes last
            longest[end + 1 - size[token]] = token
        tokens: list[int] = []
        closed = bytearray(len(word) + 1)  # positions that no exact encoding passes through
        if len(fits) >= CACHE_WORDS:
            fits.clear()
        at = 0
        while at < len(word):
            token = longest[at]
            while True:
                while token >= 0 and (closed[at + size[token]] or tokens and not fits[tokens[-1], token]):
                    token = shorter[token]
                if token >= 0:
                    break
                closed[at] = 1
                if not tokens:
                    return []
                token = tokens.pop()
                at -= size[token]
                token = shorter[token]
            tokens.append(token)
            at += size[token]
        return tokens

    def _encode_run(self, run: str) -> bytes:
        """Little-endian ids of a run of text without white space, remembered for the next time."""
        value = self.older.get(run)
        if value is None:
            value = self._merge_run(run)
        if len(self.known) >= CACHE_WORDS:  # bounds memory; only runs that are still in use move on
            self.older, self.known = self.known, {}
        self.known[run] = value
        return value

    def _merge_run(self, run: str) -> bytes:
        ids = []
        for part in self.special_pattern.split(run) if self.special_pattern else [run]:
            if part in self.special:
                ids.append(struct.pack("<I", self.special[part]))
            elif part:
                part = self.library.normalizer.normalize_str(part) if self.library.normalizer else part
                for word, _ in self.library.pre_tokenizer.pre_tokenize_str(part):
                    tokens = self.encode_word(word)
                    ids.append(struct.pack(f"<{len(tokens)}I", *tokens))
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        odd = any(c in text for c in INFORMATION_SEPARATORS)  # str.split() takes these for spaces
        known = self.known.get
        return b"".join([known(run) or self._encode_run(run)
                         for run in (SPACE.split(text) if odd else text.split()) if run])

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of token ids: the token strings, joined by spaces."""
        ids = np.frombuffer(ids, "<u4")
        if not len(ids):
            return b""
        start = self.offsets[ids]
        size = self.offsets[ids + 1] - start
        skip = np.repeat(start - (np.cumsum(size) - size), size)
        return self.token_text[skip + np.arange(len(skip))].tobytes()[:-1]


@functools.lru_cache(maxsize=1)
def codec_of(definition: str) -> BpeCodec:
    """The codec of this Python worker; later tasks find its words known."""
    return BpeCodec(definition)


def forget_codec() -> None:
    """Free the codec that an earlier task left in this Python worker."""
    codec_of.cache_clear()


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                 keep_ids: bool = False) -> DataFrame:
    """Encode and decode every whole text.

    Returns per document: doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit integers),
    decoded_sha256 (decoded UTF-8 text), and with ``keep_ids`` the ids as an array.  Null texts count
    as empty; strings of special tokens in a text become those tokens; an empty table gives an empty
    result; other columns of ``docs`` are not read.
    """
    @returns_memory
    def run(batches):
        codec = codec_of(definition)
        for batch in (b.slice(lo, CHUNK_ROWS) for b in batches for lo in range(0, len(b), CHUNK_ROWS)):
            encoded = [codec.encode(text or "") for text in batch["text"].to_pylist()]
            columns = [batch["doc_id"], pa.array([len(x) // 4 for x in encoded], pa.int64()),
                       pa.array([hashlib.sha256(x).hexdigest() for x in encoded], pa.string()),
                       pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in encoded], pa.string())]
            if keep_ids:
                columns.append(pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in encoded],
                                        pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>" if keep_ids else ""
    names = [c.split()[0] for c in schema.split(", ")]
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                .mapInArrow(run, schema))


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Definition file from a folder of tokenizers, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the documents table, encoded and decoded."""
    return encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_definition())
