"""Turn conversations into training texts with a loss mask.

A turn reads ``### role: text</turn>`` and a newline. Control strings inside
texts and roles are broken by a backslash, and backslashes are doubled, so the
turns can always be read back. The texts of a batch are assembled column-wise:
segment lengths give offsets, and one scatter copies all bytes into one buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, COLON, CLOSE = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"
_ESCAPED = re.compile(rb"\\(.)", re.S)


def escape(texts: pa.Array, role: bool = False) -> pa.Array:
    """Texts in which no control string occurs (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    pairs = [("\\", "\\\\"), ("</turn>", "<\\/turn>"), ("### ", "#\\## ")]
    for control, broken in pairs + [(": ", ":\\ ")] * role:
        texts = pc.replace_substring(texts, control, broken)
    return texts


def unescape(data: bytes) -> bytes:
    return _ESCAPED.sub(rb"\1", data) if b"\\" in data else data


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the length of each."""
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], np.diff(offsets)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer: its bytes, the turns' bounds, and start and end of their texts."""
    kinds = pc.fill_null(roles.cast(pa.large_string()), "").dictionary_encode()
    mark = lambda text: pa.scalar(text, pa.large_string())
    headers = pc.binary_join_element_wise(mark(OPEN), escape(kinds.dictionary, role=True), mark(COLON), mark(""))
    parts = [_bytes_of(headers.take(kinds.indices)), _bytes_of(escape(texts))]
    tail = np.frombuffer(CLOSE.encode(), np.uint8)
    lengths = np.stack([parts[0][1], parts[1][1], np.full(len(texts), len(tail))], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(ends[-1, -1] if len(texts) else 0, np.uint8)
    for k, (data, size) in enumerate(parts):
        source = np.cumsum(size) - size
        out[np.repeat(starts[:, k] - source, size) + np.arange(len(data))] = data
    out[(starts[:, 2:] + np.arange(len(tail))).ravel()] = np.tile(tail, len(texts))
    return out, np.r_[0, ends[:, 2]], starts[:, 1], ends[:, 1]


def _format(turns: pa.Table) -> pa.RecordBatch:
    """Whole conversations from turns in order."""
    turns = turns.combine_chunks()
    ids, roles = turns.column("conv_id").chunk(0), turns.column("role").chunk(0)
    data, bounds, starts, ends = assemble(roles, turns.column("text").chunk(0))
    first = np.r_[0, np.flatnonzero(_changes(ids)) + 1]
    cuts = bounds[np.r_[first, len(ids)]]
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data))
    trained = pc.fill_null(pc.equal(roles, TRAINED_ROLE), False).to_numpy(zero_copy_only=False)
    base = np.repeat(cuts[:-1], np.diff(np.r_[first, len(ids)]))
    offsets = np.r_[0, np.cumsum(trained)][np.r_[first, len(ids)]].astype(np.int32)
    masks = [pa.ListArray.from_arrays(pa.array(offsets), pa.array((side - base)[trained], pa.int64()))
             for side in (starts, ends)]
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), formatted, *masks],
                                      names=["conv_id", "formatted", "loss_starts", "loss_ends"])


def _changes(ids: pa.Array) -> np.ndarray:
    """Whether each id but the first differs from the one before; nulls are equal."""
    codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return codes[1:] != codes[:-1]


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        cut = np.flatnonzero(_changes(table.column("conv_id").combine_chunks()))
        if len(cut):
            done = int(cut[-1]) + 1
            yield _format(table.slice(0, done))
            held = table.slice(done).combine_chunks().to_batches()
    if held:
        yield _format(pa.Table.from_batches(held))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation (``conv_id``, ``turn``, ``role``, ``text``).

    Result: ``conv_id``, ``formatted`` and the loss mask ``loss_starts`` and
    ``loss_ends``, byte offsets of each assistant text. Turns follow ``turn``,
    ties the role and text; repeated rows are repeated turns. Null texts and
    roles are empty; turns without a ``conv_id`` form one conversation.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(_whole_conversations,
                        f"conv_id {kind}, formatted string, loss_starts array<long>, loss_ends array<long>"))


def read_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """The roles and texts of a formatted conversation."""
    turns = []
    for block in formatted.split(CLOSE.encode())[:-1]:
        role, _, text = block[len(OPEN):].partition(COLON.encode())
        turns.append((unescape(role), unescape(text)))
    return turns


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest their turns and trained texts.

    Result: ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each
    turn, a newline after both), ``loss_chars``, ``loss_sha256`` (all text under
    the loss mask) and ``formatted_chars``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = batch.column("formatted").cast(pa.binary()).to_pylist()
            for data, starts, ends in zip(texts, batch.column("loss_starts").to_pylist(), batch.column("loss_ends").to_pylist()):
                turns = read_turns(data)
                trained = b"".join(unescape(data[a:b]) for a, b in zip(starts, ends))
                rows.append((len(turns), hashlib.sha256(b"".join(r + b"\n" + t + b"\n" for r, t in turns)).hexdigest(),
                             len(trained.decode()), hashlib.sha256(trained).hexdigest(), len(data.decode())))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *[pa.array(c, t) for c, t in zip(columns, kinds)]],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
