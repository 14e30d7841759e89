"""Store a tokenised corpus as Arrow stream files of fixed-length sequences that a trainer can memory-map.

Documents are concatenated in ascending ``doc_id`` order and may span sequence boundaries. Each row is one sequence:

- ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit ids if the vocabulary requires them;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file's last sequence;
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and their exclusive end offsets.

A Parquet manifest lists the files. Every task attempt writes to a unique file name and the manifest is committed
last, so readers never see output from a lost executor or a partially written corpus.
"""

from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.folders import Folder
from tradeloom.llm import arrays, corpus, tokens
from tradeloom.operators.ordered import ordered_table
from tradeloom.workspace import materialize, new_scratch_folder

_MANIFEST = "manifest"
_FILE_SUMMARY_SCHEMA = "file string, first_doc_id bigint, n_documents bigint, n_tokens bigint, n_sequences bigint"


def write_token_files(
    docs: DataFrame, encoder: tokens.Encoder, path: str, sequence_length: int = 2048
) -> None:
    """Write one file per ``doc_id`` range to a new directory, given as an absolute path or an Arrow-compatible URI.

    The corpus input rules apply: null or empty text yields only the end token, and an empty table an empty manifest.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()

    def write_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        first_chunk = next(chunks, None)
        if first_chunk is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}-{uuid4().hex}.arrows"
        fs, root = FileSystem.from_uri(path)
        with fs.open_output_stream(f"{root}/{file_name}") as sink:
            writer = _SequenceWriter(
                sink,
                sequence_length,
                np.uint16 if encoder.max_id < 2**16 else np.uint32,
            )
            for chunk in chain([first_chunk], chunks):
                writer.add(chunk["doc_id"].to_numpy(), *encoder.encode(chunk["text"]))
            writer.close()
        yield {
            "file": [file_name],
            "first_doc_id": first_chunk["doc_id"][:1],
            "n_documents": [writer.n_documents],
            "n_tokens": [writer.n_tokens],
            "n_sequences": [-(-writer.n_tokens // sequence_length)],
        }

    sorted_docs = (
        corpus.prepare_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    with new_scratch_folder(docs.sparkSession) as scratch:
        file_stats = materialize(
            corpus.map_partitions(
                sorted_docs, write_partition, _FILE_SUMMARY_SCHEMA, tokens.PORTION_BYTES
            ),
            scratch,
        )
        totals = ordered_table(file_stats, ["first_doc_id"], scratch)
        totals = (
            totals.with_running_sum("tokens", "n_tokens")
            .with_running_sum("sequences", "n_sequences")
            .result()
        )
        manifest = totals.select(
            *file_stats.columns,
            (col("tokens") - col("n_tokens")).alias("first_token"),
            (col("sequences") - col("n_sequences")).alias("first_sequence"),
        )
        manifest.write.parquet(f"{path}/{_MANIFEST}")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's global token offset (``start``), ``n_tokens`` and ``token_ids`` from the token files.

    ``token_ids`` holds little-endian unsigned 32-bit integers. Padding is not counted. Each file is read by one task.
    """

    def read_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
        for chunk in chunks:
            for entry in chunk.to_pylist():
                with _open_input_file(path, entry["file"]) as source:
                    yield from _iter_documents(
                        pa.ipc.open_stream(source), entry["first_token"]
                    )

    manifest = spark.read.parquet(f"{path}/{_MANIFEST}").select("file", "first_token")
    partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "first_token")
    return corpus.map_partitions(
        partitioned,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )


class SequenceReader:
    """Random-access reader for training, without Spark. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, path: str):
        fs, root = FileSystem.from_uri(path)
        manifest = pq.read_table(f"{root}/{_MANIFEST}", filesystem=fs).sort_by(
            "first_sequence"
        )
        self._path = path
        self._names = manifest["file"].to_pylist()
        self._offsets = arrays.counts_to_offsets(manifest["n_sequences"].to_numpy())
        self._open_file, self._table = None, None

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the file's data."""
        if not 0 <= number < len(self):
            raise IndexError(f"there is no sequence {number} among {len(self)}")
        file_idx = np.searchsorted(self._offsets, number, side="right") - 1
        if file_idx != self._open_file:
            self._open_file, self._table = (
                file_idx,
                pa.ipc.open_stream(
                    _open_input_file(self._path, self._names[file_idx])
                ).read_all(),
            )
        row_idx = number - self._offsets[file_idx]
        return (
            self._table["input_ids"][row_idx].values.to_numpy(),
            self._table["attention_mask"][row_idx].values,
        )


class _SequenceWriter:
    """Writes token ids as batches of complete sequences and buffers the remainder."""

    def __init__(self, sink: pa.NativeFile, length: int, id_type: type):
        self.n_documents = self.n_tokens = 0
        self._length = length
        self._ids = np.empty(0, id_type)
        self._doc_ids, self._doc_ends = np.empty((2, 0), np.int64)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        self._doc_ids = np.append(self._doc_ids, doc_ids)
        self._doc_ends = np.append(self._doc_ends, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, token_ids.astype(self._ids.dtype))
        self._write(len(self._ids) // self._length)

    def close(self) -> None:
        self._write(-(-len(self._ids) // self._length))
        self._stream.close()

    def _write(self, n_sequences: int) -> None:
        if not n_sequences:
            return
        size = n_sequences * self._length
        token_ids = self._ids[:size]
        padding = (0, size - len(token_ids))
        doc_offsets = np.searchsorted(
            self._doc_ends, np.arange(n_sequences + 1) * self._length, side="right"
        )
        n_docs = doc_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(np.pad(token_ids, padding), self._length),
            pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(token_ids), bool), padding), self._length
            ),
            arrays.to_list_array(self._doc_ids[:n_docs], doc_offsets),
            arrays.to_list_array(
                ((self._doc_ends[:n_docs] - 1) % self._length + 1).astype(np.int32),
                doc_offsets,
            ),
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._doc_ids, self._doc_ends = (
            self._ids[size:],
            self._doc_ids[n_docs:],
            self._doc_ends[n_docs:] - size,
        )


def _open_input_file(path: str, file_name: str) -> pa.NativeFile:
    fs, root = FileSystem.from_uri(path)
    file_path = f"{root}/{file_name}"
    return (
        pa.memory_map(file_path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_stream(file_path)
    )


def _iter_documents(
    batches: Iterator[pa.RecordBatch], start: int
) -> Iterator[corpus.Columns]:
    pending_ids = np.empty(0, tokens.ID_TYPE)
    for batch in batches:
        unpadded_ids = (
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy()
        )
        token_ids = np.concatenate([pending_ids, unpadded_ids], dtype=tokens.ID_TYPE)
        row_idx = batch["doc_ends"].value_parent_indices().to_numpy()
        ends = (
            row_idx * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        offsets = np.append(0, len(pending_ids) + ends)
        yield {
            "doc_id": batch["doc_ids"].flatten(),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "token_ids": arrays.to_binary_array(token_ids, offsets),
        }
        pending_ids = token_ids[offsets[-1] :]
        start = start + offsets[-1]
