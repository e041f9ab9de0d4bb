"""SentencePiece encoding and decoding through a table of distinct marked words.

No piece of the supported models continues past a word marker, so a text's
segmentation is that of its marked words (markers, then the characters up to
the next marker) one after the other. Each task segments every distinct
marked word once, keeps its ids and decoded form in a table, and builds each
text's ids by looking its words up in order. The table stays in the task: to
shuffle words and ids by position would move more bytes than the texts hold.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARK = "▁"
#: A task's table is started anew beyond this many words; results don't depend on it.
TABLE_WORDS = 400_000
#: Characters of text turned into one Arrow batch.
BATCH_CHARS = 8_000_000


class PieceTable:
    """Ids and decoded text of distinct marked words, filled on demand."""

    def __init__(self, model: bytes, limit: int = TABLE_WORDS):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.limit = limit
        self.ids: dict[str, bytes] = {}
        self.decoded: dict[str, str] = {}

    def learn(self, found: set[str]) -> None:
        if len(self.ids) + len(found) > self.limit:
            self.ids.clear()
            self.decoded.clear()
        new = [w for w in found if w not in self.ids]
        # The library puts a marker before the text itself.
        pieces = self.processor.encode([w[1:] for w in new], num_threads=1)
        pieces = [p or [self.processor.piece_to_id(MARK)] for p in pieces]
        back = self.processor.decode(pieces, num_threads=1) if new else []
        for word, ids, text in zip(new, pieces, back):
            self.ids[word] = np.asarray(ids, dtype=np.int32).tobytes()
            self.decoded[word] = " " + text

    def convert(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Each text's ids (as packed 32-bit integers) and its decoded form."""
        split = re.compile(" +[^ ]*").findall
        marked = [split(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        self.learn(set().union(*marked))
        ids, decoded = self.ids.__getitem__, self.decoded.__getitem__
        return [b"".join(map(ids, m)) for m in marked], ["".join(map(decoded, m))[1:] for m in marked]


def check_model(model: bytes) -> None:
    """Refuse models whose pieces may cross a word marker or that rewrite text."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    spec = proto.normalizer_spec
    plain = spec.add_dummy_prefix and not spec.remove_extra_whitespaces and not spec.precompiled_charsmap
    if not plain or proto.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("the model rewrites white space or characters; its words can't be segmented apart")
    if any(MARK in p.piece.lstrip(MARK) for p in proto.pieces):
        raise ValueError("the model has pieces that cross a word marker")


def encode_and_decode(
    texts: DataFrame, model_file: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded_text"
) -> DataFrame:
    """Add each text's piece ids and the text that they decode to.

    All columns stay, in order; columns already named ``ids`` or ``decoded``
    are replaced. A NULL or empty text has no ids and decodes to the empty
    text. Repeated rows stay repeated, and an empty table gives an empty one.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    check_model(model)
    kept = texts.drop(*{ids, decoded} - {text})
    position = [c.lower() for c in kept.columns].index(text.lower())

    def run(batches):
        table = PieceTable(model)
        for batch in batches:
            start = 0
            lengths = [n or 0 for n in pa.compute.binary_length(batch.column(position)).to_pylist()]
            while start < batch.num_rows:
                stop, size = start + 1, lengths[start]
                while stop < batch.num_rows and size + lengths[stop] <= BATCH_CHARS:
                    size += lengths[stop]
                    stop += 1
                rows = batch.slice(start, stop - start)
                packed, back = table.convert([t or "" for t in rows.column(position).to_pylist()])
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
                lists = pa.ListArray.from_arrays(pa.array(ends), values)
                yield pa.RecordBatch.from_arrays([*rows.columns, lists, pa.array(back, pa.string())], names=names)
                start = stop

    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(decoded, T.StringType())])
    names = schema.names
    return kept.mapInArrow(run, schema)
