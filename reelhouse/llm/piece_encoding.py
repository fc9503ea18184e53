"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search walks a text once. For every position it keeps a back pointer to the best way to reach
it, and only positions within one maximum piece length of the front can still be extended. Once all
paths that survive in this window pass through one boundary, the ids before it are committed and
forgotten, so memory does not depend on the text's length.

In a byte-pair vocabulary a position has one valid last piece: the one that byte-pair merging would
not join or cut differently when it stands after the piece before it. Keeping that piece gives
exactly the ids of byte-pair merging, found left to right.

Ids of short words are remembered. The encoder is broadcast, so a Python worker keeps one with all it has learned
through all its tasks. Long words, such as whole texts in scripts without spaces, are never kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.rows import ID, TEXT
from reelhouse.session import ship_with_tasks
from reelhouse.sources.landing import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Characters of all the words whose ids a worker remembers, and of the longest of these.
REMEMBERED = 5_000_000
SHORT_WORD = 40
#: Neighbouring pieces of which a worker remembers whether merging leaves them apart.
PAIRS = 1_000_000
#: Characters of text that are searched for new words together.
BLOCK = 1 << 20
NEVER = float("inf")
NO_PIECE, UNKNOWN = -1, -2
SHORT = (2, 1)
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


class Vocabulary:
    """Pieces, merge ranks and byte pieces of a byte-pair SentencePiece model."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.texts = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        byte_ids = [i for i in range(len(self.texts)) if model.is_byte(i)]
        special = {i for i in range(len(self.texts)) if model.is_control(i) or model.is_unknown(i)} | set(byte_ids)
        self.ids = {t: i for i, t in enumerate(self.texts) if i not in special}
        self.rank = {t: -model.get_score(i) for t, i in self.ids.items()}
        self.bytes = {int(self.texts[i], 16) if self.texts[i].startswith("0x") else int(self.texts[i][1:-1], 16): i for i in byte_ids}
        # What each id decodes to, as bytes and as text; bytes of longer characters have no text of their own.
        byte_of = {i: bytes([b]) for b, i in self.bytes.items()}
        self.raw = [byte_of.get(i, b"" if i in special else t.encode()) for i, t in enumerate(self.texts)]
        self.plain = [r.decode("utf-8", "replace") for r in self.raw]
        self.part_of_character = np.array([i in byte_of and byte_of[i] > b"\x7f" for i in range(len(self.raw))])
        self.longest = max(map(len, self.ids))
        # The last three characters of each longer piece, with the lengths of the pieces that may end in them.
        ending: dict[str, set[int]] = {}
        for t in self.ids:
            if len(t) > 2:
                ending.setdefault(t[-3:], {1, 2}).add(len(t))
        self.lengths = {tail: tuple(sorted(found, reverse=True)) for tail, found in ending.items()}


def _words(text: str) -> list[str]:
    """A text cut before each run of spaces; every word is given without the first of the space marks before it."""
    if not text:
        return []
    if "  " in text or text[0] == " " or SPACE in text:
        return [word[1:] for word in WORD.findall(SPACE + text.replace(" ", SPACE))]
    return text.split(" ")


class Encoder:
    """Encodes and decodes texts, and remembers short words and piece pairs."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.pairs: dict[int, bool] = {}
        self.merges: dict[str, list[tuple[float, str, str]]] = {}
        self.words: dict[str, bytes] = {}
        self.characters = 0
        self.before: tuple[str, list[int], list[int]] = "", [NO_PIECE], [0]

    def merging(self, piece: str) -> list[tuple[float, str, str]]:
        """How byte-pair merging builds a piece: per merge its rank, and the first and last part before it."""
        known = self.merges.get(piece)
        if known is None:
            rank, parts, known = self.v.rank, list(piece), []
            while len(parts) > 1:
                best, at = min((rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                known.append((best, parts[0], parts[-1]))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known.append((NEVER, piece, piece))
            self.merges[piece] = known
        return known

    def follows(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring pieces apart: no merge across their border is ever due first."""
        rank, ours, theirs = self.v.rank, self.merging(left), self.merging(right)
        i = j = 0
        while True:
            (mine, _, tail), (yours, head, _) = ours[i], theirs[j]
            across = rank.get(tail + head, NEVER)
            if across < mine and across <= yours:
                return False
            if mine == yours == NEVER:
                return True
            if mine <= yours:
                i += 1
            else:
                j += 1

    def search(self, text: str) -> list[int]:
        """Streaming Viterbi over a text that holds no boundary known beforehand.

        The search takes up where this text parts from the one searched before it, which saves most of
        the work when texts come in sorted order.
        """
        pieces, pairs, texts, longest, lengths = self.v.ids, self.pairs, self.v.texts, self.v.longest, self.v.lengths
        ids: list[int] = []
        window = 8 * longest
        other, last, came = self.before  # per position from base on: its last piece and where that starts
        base = shared = 0
        while shared < len(last) - 1 and shared < len(text) and other[shared] == text[shared]:
            shared += 1
        del last[shared + 1 :], came[shared + 1 :]
        for end in range(shared + 1, len(text) + 1):
            for length in lengths.get(text[end - 3 : end], SHORT) if end > 2 else SHORT:
                start = end - length
                if start < base:
                    continue
                piece = pieces.get(text[start:end])
                if piece is None:
                    if length > 1:
                        continue
                    piece = UNKNOWN  # a character outside the vocabulary never merges
                else:
                    before = last[start - base]
                    if before >= 0:
                        key = before << 32 | piece
                        fits = pairs.get(key)
                        if fits is None:
                            fits = pairs[key] = self.follows(texts[before], texts[piece])
                        if not fits:
                            continue
                last.append(piece)
                came.append(start)
                break
            if end - base > window:
                boundary = self._meeting(came, base, end - longest + 1, end)
                self._commit(text, last, came, base, boundary, ids)
                last, came, base = last[boundary - base :], came[boundary - base :], boundary
        self._commit(text, last, came, base, len(text), ids)
        self.before = (text, last, came) if base == 0 else ("", [NO_PIECE], [0])
        return ids

    @staticmethod
    def _meeting(came: list[int], base: int, oldest: int, newest: int) -> int:
        """The last boundary on all paths that end between two positions, those that can still grow."""
        alive = set(range(oldest, newest + 1))
        while len(alive) > 1:
            front = max(alive)
            alive.remove(front)
            alive.add(came[front - base])
        return alive.pop()

    def _commit(self, text: str, last: list[int], came: list[int], base: int, boundary: int, ids: list[int]) -> None:
        """Emit the path from base to a boundary; characters outside the vocabulary become their bytes."""
        path, at = [], boundary
        while at > base:
            start = came[at - base]
            if last[at - base] == UNKNOWN:
                path += [self.v.bytes[b] for b in reversed(text[start:at].encode("utf-8", "surrogatepass"))]
            else:
                path.append(last[at - base])
            at = start
        ids += reversed(path)

    def _learn(self, words: set[str]) -> None:
        """Search the short words among these that are not known yet, in one sorted sweep."""
        if self.characters > REMEMBERED:
            self.words.clear()
            self.characters = 0
        if len(self.pairs) > PAIRS:
            self.pairs.clear()
        for word in sorted(w for w in words.difference(self.words) if len(w) <= SHORT_WORD):
            self.words[word] = np.array(self.search(SPACE + word), np.int32).tobytes()
            self.characters += len(word)

    def _ids(self, word: str) -> bytes:
        known = self.words.get(word)
        return np.array(self.search(SPACE + word), np.int32).tobytes() if known is None else known

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text. No piece holds a space mark after another character, so all paths meet before each word."""
        block, size = [], 0
        for text in texts:
            block.append(_words(text))
            size += len(text)
            if size > BLOCK:
                yield from self._encode(block)
                block, size = [], 0
        yield from self._encode(block)

    def _encode(self, block: list[list[str]]) -> Iterator[np.ndarray]:
        self._learn(set().union(*block))
        for words in block:
            yield np.frombuffer(b"".join(map(self._ids, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of an array of ids; control ids give nothing, the leading space mark is dropped."""
        if self.v.part_of_character[ids].any():
            text = b"".join(map(self.v.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
        else:
            text = "".join(map(self.v.plain.__getitem__, ids.tolist()))
        return text.replace(SPACE, " ").removeprefix(" ")


def read_vocabulary(model_path: str | None = None) -> Vocabulary:
    """The model at `model_path`, by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    return Vocabulary(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encoded(encoder: Broadcast, text: str = TEXT) -> Column:
    """Piece ids of a text column and the SHA-256 of the text they decode to; null and empty texts give an empty list.

    The encoder's vocabulary must come from a byte-pair model without text normalisation.
    """

    @F.arrow_udf("struct<ids array<int>, decoded_sha256 string>")
    def encode(texts: pa.Array) -> pa.Array:
        found = list(encoder.value.encode(t.as_py() or "" for t in texts))
        digests = [sha256(encoder.value.decode(ids).encode()).hexdigest() for ids in found]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.empty(0, np.int32)])))
        return pa.StructArray.from_arrays([lists, pa.array(digests, pa.string())], ["ids", "decoded_sha256"])

    return encode(F.col(text))


def decoded(vocabulary: Vocabulary, ids: str = "ids") -> Column:
    """Texts of a column of piece ids; a null list gives an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for lists in batches:
            ids, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            yield pa.array([encoder.decode(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

    return decode(F.coalesce(F.col(ids), F.array().cast("array<int>")))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, n_pieces, ids and decoded_sha256 of every document, one row per input row; an empty table gives none."""
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))
    found = docs.select(ID, encoded(encoder).alias("_found")).select(ID, "_found.*")
    return found.select(ID, F.size("ids").cast("long").alias("n_pieces"), "ids", "decoded_sha256")


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document of the corpus, and the digest of the text they decode to."""
    return encode_documents(read_table(spark, data_dir, "documents"), read_vocabulary())


ship_with_tasks(__name__)
