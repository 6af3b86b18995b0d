"""Byte-level BPE encoding and decoding with SentencePiece.

A rank file lists byte strings in merge order. Each becomes a SentencePiece
piece: every byte is written as the character 256 places up, the score is the
negative rank, and normalisation is off. Merging the best-scored pair first is
then the same as merging the lowest rank first.

Texts are cut by the split pattern and each pre-token is encoded on its own.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode white space, which the split pattern's \s stands for.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A space alone between other characters always starts a pre-token, so texts can be
#: cut there first and the pieces, mostly words, be looked up whole.
_WORD_START = re.compile(f" (?<![{_SPACE}] )(?![{_SPACE}])")

_SHIFT = {b: 256 + b for b in range(256)}
_UNSHIFT = {256 + b: b for b in range(256)}
#: Words whose ids a worker remembers, their greatest length, and characters that are encoded in one go.
MEMO_WORDS, MEMO_CHARS, GROUP_CHARS = 400_000, 40, 500_000


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file in rank order."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} have gaps or repeats")
    return [token for _, token in ranked]


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the ranks."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=token.decode("latin-1").translate(_SHIFT), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model.SentencePiece.UNKNOWN)
    spec = model.trainer_spec
    spec.model_type, spec.vocab_size = spec.BPE, len(model.pieces)
    spec.unk_id, spec.bos_id, spec.eos_id, spec.pad_id = len(tokens), -1, -1, -1
    norm = model.normalizer_spec
    norm.name, norm.add_dummy_prefix, norm.remove_extra_whitespaces, norm.escape_whitespaces = "identity", False, False, False
    return model.SerializeToString()


def _packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes with a model of ``model_bytes``."""

    def __init__(self, model: bytes):
        self.pieces = SentencePieceProcessor(model_proto=model)
        pieces = self.pieces.id_to_piece(list(range(len(self.pieces) - 1)))
        self.tokens = [piece.translate(_UNSHIFT).encode("latin-1") for piece in pieces]
        self.ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self.split = regex.compile(SPLIT_PATTERN)
        self.memo: dict[str, bytes] = {}

    def _pre_tokens(self, word: str) -> list[str]:
        """The pre-tokens of a word and the space before it."""
        if word.isalpha():
            return [" " + word]
        if word[:-1].isalpha() and word[-1] in ".,;:!?":
            return [" " + word[:-1], word[-1]]
        return self.split.findall(" " + word)

    def _pack(self, cut: list[list[str]]) -> list[bytes]:
        """The packed ids of each list of pre-tokens, with one call for all that are new."""
        ranks, new = self.ranks, list({token for tokens in cut for token in tokens})
        pieces = [token.encode().decode("latin-1").translate(_SHIFT) for token in new]
        # a whole pre-token in the vocabulary is one id, also where no merges lead to it
        ids = {token: _packed((ranks[piece],)) for token, piece in zip(new, pieces, strict=True) if piece in ranks}
        longer = [(token, piece) for token, piece in zip(new, pieces, strict=True) if piece not in ranks]
        encoded = self.pieces.encode([piece for _, piece in longer], num_threads=1)
        ids.update((token, _packed(each)) for (token, _), each in zip(longer, encoded, strict=True))
        return [ids[tokens[0]] if len(tokens) == 1 else b"".join(map(ids.__getitem__, tokens)) for tokens in cut]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        memo = self.memo
        if len(memo) > MEMO_WORDS:
            memo.clear()
        cut = [_WORD_START.split(text) for text in texts]
        heads = self._pack([self.split.findall(words.pop(0)) for words in cut])
        new = list(set().union(*cut).difference(memo))
        memo.update(zip(new, self._pack(list(map(self._pre_tokens, new))), strict=True))
        packed = [head + b"".join(map(memo.__getitem__, words)) for head, words in zip(heads, cut, strict=True)]
        for word in new:
            if len(word) > MEMO_CHARS:
                del memo[word]
        return packed

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_series(self, texts: pd.Series) -> Iterator[bytes]:
        """``encode_all`` for any number of texts, some at a time."""
        group, chars = [], 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars > GROUP_CHARS:
                yield from self.encode_all(group)
                group, chars = [], 0
        yield from self.encode_all(group)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def _codec(model: bytes) -> ByteBpe:
    """One codec per worker process, so that its memo serves all tasks."""
    return ByteBpe(model)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add binary column ``ids``: the token ids of ``text``, four little-endian bytes each.

    The whole text is encoded, without special tokens; a missing text counts as empty.
    """
    encode = F.pandas_udf(lambda texts: pd.Series(list(_codec(model).encode_series(texts)), dtype=object), "binary")
    return docs.withColumn(ids, encode(F.coalesce(F.col(text), F.lit(""))))


def decode_ids(encoded: DataFrame, model: bytes, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add binary column ``data``: the UTF-8 bytes that the token ids in ``ids`` stand for."""
    decode = F.pandas_udf(lambda packed: packed.map(_codec(model).decode).astype(object), "binary")
    return encoded.withColumn(data, decode(F.col(ids)))


def encode_and_check(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``encode_texts``, and column ``exact``: whether decoding the ids gives the text again.

    One function does both, as Spark would encode every text twice for two that are chained.
    """
    def encode(texts: pd.Series) -> pd.DataFrame:
        codec = _codec(model)
        ids = list(codec.encode_series(texts))
        exact = [codec.decode(each) == text.encode() for each, text in zip(ids, texts, strict=True)]
        return pd.DataFrame({"token_ids": pd.Series(ids, dtype=object), "exact": pd.Series(exact, dtype=bool)})

    both = F.pandas_udf(encode, "token_ids binary, exact boolean")(F.coalesce(F.col(text), F.lit("")))
    kept = [c for c in docs.columns if c not in ("token_ids", "exact")]
    return docs.select(*kept, both.alias("_encoded")).select(*kept, "_encoded.*")


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every document and decode it again; fingerprints of both results per ``doc_id``."""
    def digest(batches):
        codec = _codec(model)
        for batch in batches:
            rows = [(doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest())
                    for doc_id, ids in zip(batch["doc_id"], codec.encode_series(batch["text"]), strict=True)]
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInPandas(digest, schema)
