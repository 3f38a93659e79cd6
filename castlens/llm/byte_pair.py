"""Byte-pair encoding and decoding of whole texts, in pieces that give the tokenizer's own ids.

The tokenizer never puts a word and the white space after it into one token, so a text can be cut
there and each distinct piece encoded once. A piece that stays long without such a place (a table
row, a script without spaces, encoded data) is encoded by tree concatenation: its halves are
encoded in parallel, and around each join a growing window is encoded anew until its first and last
tokens are those that the two sides have there. Neighbouring tokens that an encoding has put side by
side stay valid side by side, so the joined ids are those of the whole piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from castlens.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Longest piece, in characters, that is encoded at once.
LEAF_CHARS = 128
#: Distinct pieces that a task remembers before it starts anew.
KNOWN_PIECES = 400_000
#: Short pieces that are encoded as one text.
JOINED_PIECES = 1000

#: A space or line feed after a character that is white space under no definition.
_CUT = re.compile(r"(?<=[^\x00-\x20\x7f-\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff])(?=[ \n])")


class PieceEncoder:
    """Encodes texts with one tokenizer and remembers the pieces it has seen."""

    def __init__(self, vocabulary: str, leaf_chars: int = LEAF_CHARS):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf_chars = leaf_chars
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: The tokenizer takes these strings out of a text before anything else.
        self.special = re.compile("(" + "|".join(special) + ")") if special else None
        vocabulary_ids = self.tokenizer.get_vocab()
        #: Bytes of each token: its name has one character for each.
        self.token_bytes = np.zeros(max(vocabulary_ids.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary_ids.values())] = list(map(len, vocabulary_ids))
        self.known: dict[str, tuple[str, int, str]] = {}

    def _encode_all(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; the halves of long ones are encoded together, then joined upwards."""
        long = [i for i, t in enumerate(texts) if len(t) > self.leaf_chars]
        if not long:
            return self._encode_all(texts)
        cut = {i: len(texts[i]) // 2 for i in long}
        parts = [p for i, t in enumerate(texts) for p in ((t[: cut[i]], t[cut[i] :]) if i in cut else (t,))]
        encoded = iter(self._ids_of(parts))
        return [self._join(t[: cut[i]], next(encoded), t[cut[i] :], next(encoded)) if i in cut else next(encoded) for i, t in enumerate(texts)]

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Ids of left + right, from those of both."""
        size = 4
        while size < max(len(left_ids), len(right_ids)):
            before, after = left_ids[-size:], right_ids[:size]
            head, tail = self.tokenizer.decode(before, skip_special_tokens=False), self.tokenizer.decode(after, skip_special_tokens=False)
            # A character cut in two by the window's edge does not come back as it was.
            if left.endswith(head) and right.startswith(tail):
                window = self._encode_all([head + tail])[0]
                agree_left = len(before) == len(left_ids) or window[:2] == before[:2]
                agree_right = len(after) == len(right_ids) or window[-2:] == after[-2:]
                if agree_left and agree_right:
                    return left_ids[: len(left_ids) - len(before)] + window + right_ids[len(after) :]
            size *= 2
        return self._encode_all([left + right])[0]

    def _encode_joined(self, pieces: list[str]) -> tuple[list[list[int]], str]:
        """Ids of pieces that may be cut from one text, by encoding that text; and the text decoded."""
        ids = self._encode_all(["".join(pieces)])[0]
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(p.encode()) for p in pieces])) + 1
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())], self.tokenizer.decode(ids, skip_special_tokens=False)

    def learn(self, pieces: set[str]) -> None:
        """Encode and decode the pieces that are not known yet, short ones many at a time."""
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        short = [p for p in new if len(p) <= self.leaf_chars and p[0] in " \n" and p[-1].isprintable() and p[-1] != " "]
        for start in range(0, len(short), JOINED_PIECES):
            part = short[start : start + JOINED_PIECES]
            ids, decoded = self._encode_joined(part)
            if decoded == "".join(part):
                self.known.update((p, (",".join(map(str, own)), len(own), p)) for p, own in zip(part, ids))
        rest = [p for p in new if p not in self.known]
        ids = self._ids_of(rest)
        for piece, own, text in zip(rest, ids, self.tokenizer.decode_batch(ids, skip_special_tokens=False)):
            self.known[piece] = ",".join(map(str, own)), len(own), text

    def _pieces(self, text: str) -> list[str]:
        parts = self.special.split(text) if self.special else [text]
        return [piece for part in parts if part for piece in _CUT.split(part)]

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """For each text, the number of ids, the decimal ids joined by commas, and the text decoded from them."""
        cut = [self._pieces(text) for text in texts]
        self.learn(set().union(*cut))
        out = []
        for pieces in cut:
            ids, counts, decoded = zip(*map(self.known.__getitem__, pieces)) if pieces else ((), (), ())
            out.append((sum(counts), ",".join(ids), "".join(decoded)))
        return out


def encode_texts(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    ``vocabulary_path`` is a tokenizer file of byte-level pairs that the driver can read; its content
    (a few MB) goes to the tasks. Returns id, ``ids`` (decimal, joined by commas), ``n_tokens`` and
    ``decoded``. Special tokens written in a text are read as such, none are added. A null or empty
    text has no ids and decodes to an empty text. Repeated rows and null ids each keep their row;
    other columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                counts, ids, decoded = zip(*encoder.encode([t or "" for t in part.column(1).to_pylist()]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)], ["id", "n", "ids", "decoded"])

    id_type = docs.schema[id_column].dataType.simpleString()
    encoded = docs.select(F.col(id_column), F.col(text_column)).mapInArrow(run, f"id {id_type}, n_tokens long, ids string, decoded string")
    return encoded.withColumnRenamed("id", id_column)


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    The tokenizer file is looked up in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), path)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
