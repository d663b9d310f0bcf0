"""Byte-pair encoding and decoding with SentencePiece vocabularies, in vectorised merge rounds."""

from __future__ import annotations

import codecs
import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from vigil.sources.tables import read_table

SPACE = "▁"
NO_PAIR = np.int32(2 ** 31 - 1)
# Distinct words whose ids a worker keeps for later texts, and characters it encodes at once.
KEPT_WORDS = 250_000
SLICE_CHARS = 1_000_000


class PieceCodec:
    """Encodes and decodes with the pieces of one SentencePiece BPE model.

    The library reads the vocabulary and normalises texts; merging and decoding are done here.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.vocab_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) for i in range(size)]
        self.unknown = self.model.unk_id()
        self.byte_ids = np.full(256, self.unknown, np.int32)
        self.has_bytes = False
        for i in range(size):
            if self.model.is_byte(i):
                self.byte_ids[int(pieces[i][3:-1], 16)] = i
                self.has_bytes = True
        ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.char_ids = np.full(0x110000, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        self.longest = max(map(len, ids), default=1)
        self._load_pairs(ids, size)
        self._load_texts(pieces, special)
        self.word_pattern = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            self.word_pattern = re.compile(".+", re.S)
        self.index: dict[str, int] = {}
        self.flat, self.ends = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.space_run = 0
        self.space_run = self._space_period(ids)

    def _load_pairs(self, ids: dict[str, int], size: int) -> None:
        """All pairs of pieces that join to a piece, by key, with the rank of the joined piece's score."""
        rows = [(ids[p[:k]] * size + ids[p[k:]], -self.model.get_score(i), i)
                for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids]
        rows.sort()
        self.size = size
        self.keys = np.array([r[0] for r in rows] + [2 ** 62], np.int64)
        ranks = np.unique(np.array([r[1] for r in rows]), return_inverse=True)[1] if rows else []
        self.ranks = np.append(ranks, NO_PAIR).astype(np.int32)
        self.joined = np.array([r[2] for r in rows] + [0], np.int32)
        # A rank is settled if none of its joined pieces joins again at the same or a better rank.
        # All its pairs in a word can then be joined in one round.
        next_rank = np.full(size, NO_PAIR, np.int32)
        for side in (self.keys[:-1] // size, self.keys[:-1] % size):
            np.minimum.at(next_rank, side, self.ranks[:-1])
        self.settled = np.ones(int(self.ranks[:-1].max(initial=0)) + 1, bool)
        self.settled[self.ranks[:-1][next_rank[self.joined[:-1]] <= self.ranks[:-1]]] = False

    def _load_texts(self, pieces: list[str], special: list[bool]) -> None:
        texts = []
        for i, piece in enumerate(pieces):
            if self.model.is_byte(i):
                texts.append(bytes([int(piece[3:-1], 16)]))
            elif self.model.is_unknown(i):
                texts.append(" ⁇ ".encode())
            else:
                texts.append(b"" if special[i] else piece.replace(SPACE, " ").encode())
        self.text_sizes = np.array([len(t) for t in texts], np.int64)
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.control = np.array([self.model.is_control(i) for i in range(len(pieces))], bool)
        self.opens_with_space = np.array([not s and p.startswith(SPACE) for p, s in zip(pieces, special, strict=True)], bool)
        self.drops_first_space = self.model.normalize("a").startswith(SPACE)

    def _space_period(self, ids: dict[str, int]) -> int:
        """Length of the piece that a long run of spaces starts with, again and again; 0 if there is none."""
        period = max((len(p) for p in ids if p.strip(SPACE) == ""), default=0)
        runs = np.split(*self.merge_words([SPACE * n for n in range(1, 4 * period + 1)]))
        whole = ids.get(SPACE * period)
        repeats = all(runs[n - 1].tolist() == [whole, *runs[n - period - 1].tolist()]
                      for n in range(period + 1, 4 * period + 1))
        return period if period and repeats else 0

    def words(self, text: str) -> list[str]:
        """The normalised text in parts that no piece reaches across."""
        words = self.word_pattern.findall(self.model.normalize(text))
        period = self.space_run
        if not period or SPACE * (3 * period) not in text.replace(" ", SPACE):
            return words
        out = []
        for word in words:
            spaces = len(word) - len(word.lstrip(SPACE))
            whole = max(0, spaces // period - 1)
            out += [SPACE * period] * whole + [word[whole * period:]]
        return out

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each pair stands in the table of pairs; the last entry stands for none."""
        key = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.size + right)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, at, len(self.keys) - 1)

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and where each word ends.

        All symbols lie in one array. In a round every word joins its leftmost pair of the best rank,
        and the array closes up. Long words are cut into blocks wider than any piece. A block may
        join its own best pair if neither neighbour has a better one: whatever those join later
        cannot reach it. So a word of any length takes few rounds.
        """
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbol, word, at = self.char_ids[chars], np.repeat(np.arange(len(words)), sizes), np.arange(len(chars))
        pair = np.full(len(chars), len(self.keys) - 1)
        inner = np.flatnonzero(word[1:] == word[:-1])
        pair[inner] = self.pairs(symbol[inner], symbol[inner + 1])
        done = []
        while len(symbol):
            rank = self.ranks[pair]
            block, first_of_word, last_of_word = self.blocks(word)
            starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
            least = np.minimum.reduceat(rank, starts)
            before = np.where(first_of_word, NO_PAIR, np.concatenate([[NO_PAIR], least[:-1]]))
            after = np.where(last_of_word, NO_PAIR, np.concatenate([least[1:], [NO_PAIR]]))
            chosen = self.chosen_pairs(rank, block, least, before, after)
            symbol[chosen] = self.joined[pair[chosen]]
            stays = np.ones(len(symbol), bool)
            stays[chosen + 1] = False
            new = chosen - np.arange(len(chosen))
            symbol, word, at, pair = symbol[stays], word[stays], at[stays], pair[stays]
            changed = np.concatenate([new, new[new > 0] - 1])
            inner = changed[changed + 1 < len(symbol)]
            inner = inner[word[inner] == word[inner + 1]]
            pair[changed] = len(self.keys) - 1
            pair[inner] = self.pairs(symbol[inner], symbol[inner + 1])
            open_words = np.zeros(len(words), bool)
            open_words[word[pair < len(self.keys) - 1]] = True
            is_open = open_words[word]
            if not is_open.all():
                done.append((at[~is_open], symbol[~is_open], word[~is_open]))
                symbol, word, at, pair = symbol[is_open], word[is_open], at[is_open], pair[is_open]
        return self.word_ids(done, chars, len(words))

    def blocks(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The block of each symbol, and whether each block is the first and the last of its word."""
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        sizes = np.diff(np.append(starts, len(word)))
        width = 2 * self.longest
        count = np.maximum(1, sizes // width)
        first = np.cumsum(count) - count
        within = (np.arange(len(word)) - np.repeat(starts, sizes)) // width
        block = np.repeat(first, sizes) + np.minimum(within, np.repeat(count - 1, sizes))
        is_first, is_last = np.zeros(count.sum(), bool), np.zeros(count.sum(), bool)
        is_first[first] = True
        is_last[first + count - 1] = True
        return block, is_first, is_last

    def chosen_pairs(self, rank, block, least, before, after) -> np.ndarray:
        hits = np.flatnonzero((rank == least[block]) & (rank < NO_PAIR))
        if not len(hits):
            return hits
        home, best = block[hits], rank[hits]
        free = (before >= least) & (after >= least)
        new_run = np.concatenate([[True], (hits[1:] != hits[:-1] + 1) | (best[1:] != best[:-1])])
        order = np.arange(len(hits))
        run = np.maximum.accumulate(np.where(new_run, order, 0))
        # Of overlapping pairs the leftmost goes first, then every second one.
        together = ((order - run) % 2 == 0) & free[home] & free[home[run]]
        first = np.concatenate([[True], home[1:] != home[:-1]])
        alone = first & free[home] & (before[home] > best)
        return hits[np.where(self.settled[best], together, alone)]

    def word_ids(self, done: list[tuple], chars: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        if not done:
            return np.zeros(0, np.int32), np.zeros(count, np.int64)
        at, symbol, word = (np.concatenate(c) for c in zip(*done, strict=True))
        order = np.argsort(at)
        at, symbol, word = at[order], symbol[order], word[order]
        unknown = np.flatnonzero(symbol < 0)
        if len(unknown):
            spelt = [self.byte_ids[list(chr(c).encode("utf-8", "replace"))] if self.has_bytes else np.array([self.unknown])
                     for c in chars[at[unknown]].tolist()]
            sizes = np.ones(len(symbol), np.int64)
            sizes[unknown] = [len(s) for s in spelt]
            is_unknown = np.repeat(symbol < 0, sizes)
            symbol, word = np.repeat(symbol, sizes), np.repeat(word, sizes)
            symbol[is_unknown] = np.concatenate(spelt)
        return symbol, np.cumsum(np.bincount(word, minlength=count))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text. A word is merged once, however often it occurs."""
        per_text = [self.words(t) if t else [] for t in texts]
        if len(self.index) > KEPT_WORDS:
            self.index, self.flat, self.ends = {}, np.zeros(0, np.int32), np.zeros(0, np.int64)
        new = list({w for words in per_text for w in words if w not in self.index})
        if new:
            ids, ends = self.merge_words(new)
            self.index.update(zip(new, range(len(self.ends), len(self.ends) + len(new)), strict=True))
            self.ends = np.concatenate([self.ends, len(self.flat) + ends])
            self.flat = np.concatenate([self.flat, ids])
        out = []
        for words in per_text:
            rows = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
            ends = self.ends[rows]
            starts = np.where(rows > 0, self.ends[rows - 1], 0)
            out.append(gather(self.flat, starts, ends - starts))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids. Bytes that are no valid UTF-8 become replacement characters."""
        # A control piece has no text, but bytes on its two sides don't make one character.
        parts = np.split(ids, np.flatnonzero(self.control[ids]))
        text = "".join(gather(self.text_bytes, self.text_starts[p], self.text_sizes[p]).tobytes()
                       .decode("utf-8", "one-for-each-byte") for p in parts)
        shown = ids[~self.control[ids]]
        drop = self.drops_first_space and len(shown) and self.opens_with_space[shown[0]]
        return text[1:] if drop else text


codecs.register_error("one-for-each-byte", lambda error: ("�" * (error.end - error.start), error.end))


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + size]``, one after another."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


CODECS: dict[bytes, PieceCodec] = {}


def codec_of(model: bytes) -> PieceCodec:
    """The codec of a model, built once in each worker."""
    if model not in CODECS:
        CODECS[model] = PieceCodec(model)
    return CODECS[model]


def slices(sizes: np.ndarray, most: int = SLICE_CHARS):
    """Bounds of runs of texts with about ``most`` characters each."""
    part = np.cumsum(sizes) // most
    edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(sizes) else []
    return zip(edges[:-1], edges[1:], strict=True)


def read_model(model_path: str) -> bytes:
    with open(model_path, "rb") as file:
        return file.read()


def encoded(codec: PieceCodec, texts: pa.Array):
    """The ids of a batch of texts, in parts of bounded size."""
    sizes = np.nan_to_num(pa.compute.utf8_length(texts).to_numpy(zero_copy_only=False)).astype(np.int64)
    for start, end in slices(sizes):
        yield codec.encode(texts.slice(start, end - start).to_pylist())


def id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32()))


# Spark repeats a deterministic function in every expression that uses its result. Encoding is costly,
# so both functions below are declared as not deterministic, though they are.
def encode_column(text: str | Column, model: bytes) -> Column:
    """The token ids of a text column as an array. Null and empty texts have none."""
    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        parts = [id_lists(ids) for ids in encoded(codec_of(model), texts)]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *parts])
    return encode.asNondeterministic()(text)


def round_trip_column(text: str | Column, model: bytes) -> Column:
    """The token ids of a text column, and the text they decode to, in one pass."""
    @F.arrow_udf("ids array<int>, text string")
    def round_trip(texts: pa.Array) -> pa.Array:
        codec = codec_of(model)
        ids, back = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.string())]
        for part in encoded(codec, texts):
            ids.append(id_lists(part))
            back.append(pa.array([codec.decode(i) for i in part], pa.string()))
        return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(back)], names=["ids", "text"])
    return round_trip.asNondeterministic()(text)


def decode_column(ids: str | Column, model: bytes) -> Column:
    """The text that an array of token ids stands for. Null counts as no ids."""
    @F.arrow_udf(StringType())
    def decode(lists: pa.Array) -> pa.Array:
        codec = codec_of(model)
        return pa.array([codec.decode(np.asarray(row.values)) if row.is_valid else "" for row in lists], pa.string())
    return decode(ids)


def tokenized(documents: DataFrame, model_path: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """``documents`` with the token ids of each text, as the SentencePiece library encodes it.

    ``model_path`` is a BPE model file that the session's driver can read; tasks get its content. Null and
    empty texts have an empty list. Rows stay one to one, and a column named ``ids_column`` is replaced.
    """
    return documents.withColumn(ids_column, encode_column(text_column, read_model(model_path)))


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The number of tokens of every document, with digests of its ids and of the text they decode to."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    trip = round_trip_column("text", read_model(path)).alias("trip")
    return (read_table(spark, tables_dir, "documents").select("doc_id", trip)
            .select("doc_id", F.size("trip.ids").cast("bigint").alias("n_tokens"),
                    F.sha2(F.array_join("trip.ids", ","), 256).alias("ids_sha256"),
                    F.sha2(F.col("trip.text"), 256).alias("decoded_sha256")))
