"""Store a tokenised corpus in binary files that support random access to any token.

A corpus folder contains ``*.dac`` files and a Parquet ``manifest`` that lists them in order. Each
file consists of little-endian 64-bit words: a signature, the document count, the document ids,
their validity flags, the token offsets, and the tokens as directly addressable codes.

Each task attempt writes to unique file names, and only the attempt that Spark commits is recorded
in the manifest. A lost executor can leave orphan files behind, but cannot corrupt the corpus.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, octet_length, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from salestrata.llm import addressable_codes, batches
from salestrata.llm.addressable_codes import WORD_DTYPE, AddressableCodes
from salestrata.llm.batches import get_list_offsets, to_list_array, sizes_to_offsets
from salestrata.llm.corpus import overridden, materialise
from salestrata.llm.memo import WordTokenCache
from salestrata.sources.folders import Folder

_SIGNATURE = b"TOKDAC01"
_ENTRY_SCHEMA = "part long, name string, start long, n_tokens long"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_TASK_BYTES = 128 << 20
_WORDS_PER_CALL = 256
_TOKENS_PER_READ = 1 << 18


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array([bool(re.match(pattern, bytes([byte]))) for byte in range(256)])


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes where the byte-level pre-tokenizer always starts a new word.

    These are whitespace after a visible character, and a comma or full stop after a letter.
    """
    space_positions = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    punct_positions = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    # UTF-8 lead bytes that never start a whitespace character, keyed by character length in bytes.
    visible_lead_bytes = {1: rb"[!-~]", 2: rb"[\xC3-\xDF]", 3: rb"[\xE0\xE4-\xEF]"}
    is_boundary = np.zeros(len(data), bool)
    for size, pattern in visible_lead_bytes.items():
        is_boundary[
            space_positions[
                _build_byte_mask(pattern)[
                    data.take(space_positions - size, mode="wrap")
                ]
            ]
        ] = True
    is_boundary[
        punct_positions[_build_byte_mask(rb"[A-Za-z]")[data[punct_positions - 1]]]
    ] = True
    return is_boundary


def _uses_byte_level_splitting(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in definition["added_tokens"]
        )
    )


class TextEncoder:
    """Encode one task's texts to token ids with the ``tokenizers`` library, adding no special tokens.

    A byte-level tokenizer never merges across words, so ``by_word`` encodes each distinct word once
    and caches the result. This is several times faster and produces the same ids.
    """

    def __init__(self, definition: str, by_word: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordTokenCache() if by_word else None
        # A byte-level token has one character per byte, so its length is its size in bytes.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        token_ids = [
            np.array(encode([text])[0].ids, np.int32) for text in texts.to_pylist()
        ]
        return pa.array(token_ids, pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each run of non-merging words as one text, then split its tokens by byte length."""
        data, offsets = batches.to_bytes(words)
        is_run_start = ~_find_safe_boundaries(data)[offsets[:-1]]
        is_run_start[::_WORDS_PER_CALL] = True
        runs = batches.from_bytes(data, offsets[np.append(is_run_start, True)])
        token_ids = self._encode_texts(runs).flatten().to_numpy()
        return to_list_array(
            token_ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[token_ids]), offsets),
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._memo:
            data, offsets = batches.to_bytes(texts)
            return self._memo.encode(
                data, offsets, _find_safe_boundaries(data), self._encode_words
            )
        return self._encode_texts(texts)


def _locate(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri)


class TokenFile:
    """A single corpus file. Local files are memory-mapped, so only accessed pages are read."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _locate(uri)
        is_local = isinstance(filesystem, pyarrow.fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            words = np.frombuffer(source.read_buffer(), WORD_DTYPE)
        if words[:1].tobytes() != _SIGNATURE:
            raise ValueError(f"{uri} is not a token file")
        n_docs = int(words[1])
        doc_ids, validity, offsets, codes = np.split(
            words[2:], [n_docs, 2 * n_docs, 3 * n_docs + 1]
        )
        self.doc_ids = pa.array(doc_ids.view("<i8"), mask=validity == 0)
        self.offsets = offsets.view("<i8")
        self.tokens = AddressableCodes(codes)

    @staticmethod
    def write(
        uri: str, doc_ids: pa.Array, sizes: np.ndarray, tokens: np.ndarray
    ) -> None:
        index = (
            [len(sizes)],
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
            sizes_to_offsets(sizes),
        )
        filesystem, path = _locate(uri)
        with filesystem.open_output_stream(path) as sink:
            sink.write(_SIGNATURE)
            sink.write(
                np.concatenate([np.asarray(section).astype("<i8") for section in index])
            )
            sink.write(addressable_codes.encode(tokens))


def _tokenise_batches(
    record_batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    file_tokens: int,
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Yield the file index, document ids, token counts and tokens for each batch slice."""
    total_tokens = 0
    for batch in batches.slice_batches(
        record_batches, min(batches.SLICE_BYTES, file_tokens)
    ):
        encoded = encoder(batch["text"])
        offsets = get_list_offsets(encoded)
        tokens = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
        # Copy the ids so that the batch and its texts can be freed.
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        yield total_tokens // file_tokens, doc_ids, np.diff(offsets) + 1, tokens
        total_tokens += len(tokens)
        pa.default_memory_pool().release_unused()


def write_token_files(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 22,
) -> None:
    """Tokenise each text in full, append ``end_id`` and write the corpus in ascending id order.

    Files roll over at a document boundary after about ``file_tokens`` tokens. A null or empty text
    produces only ``end_id``. Null ids sort last, and rows with duplicate ids are all written,
    ordered by text hash. Other columns are ignored. An empty input gives an empty manifest. Raises
    ``FileExistsError`` if the folder already has a manifest.
    """
    if folder.contains("manifest"):
        raise FileExistsError(f"{folder.path} already holds a corpus")
    definition = Path(tokenizer_path).read_text("utf-8")
    root = folder.uri()
    by_word = _uses_byte_level_splitting(json.loads(definition))

    def write_partition(record_batches):
        filesystem, path = _locate(root)
        filesystem.create_dir(path)
        partition_id = TaskContext.get().partitionId()
        start = 0
        slices = _tokenise_batches(
            record_batches, TextEncoder(definition, by_word), end_id, file_tokens
        )
        for file_index, file_slices in groupby(
            slices, key=lambda batch_slice: batch_slice[0]
        ):
            _, doc_ids, sizes, tokens = zip(*file_slices)
            name = f"{partition_id:06}-{file_index:05}-{uuid.uuid4().hex}.dac"
            tokens = np.concatenate(tokens)
            TokenFile.write(
                f"{root}/{name}",
                pa.concat_arrays(doc_ids),
                np.concatenate(sizes),
                tokens,
            )
            entry = {
                "part": partition_id,
                "name": name,
                "start": start,
                "n_tokens": len(tokens),
            }
            yield pa.RecordBatch.from_pylist([entry])
            start += len(tokens)

    texts = docs.select(col("doc_id").cast("long"), batches.to_valid_utf8())
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    # Large tasks get more word cache hits, and running them in full waves leaves no core idle.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    waves = (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) // (
        cores * _TASK_BYTES
    ) + 1
    sorted_texts = texts.repartitionByRange(
        waves * cores, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    # Small Arrow batches leave more task memory for the tokenizer and its word cache.
    with overridden(docs.sparkSession, _ARROW_BATCH_BYTES_CONF, batches.SLICE_BYTES):
        entries = materialise(sorted_texts.mapInArrow(write_partition, _ENTRY_SCHEMA))
    partition_sizes = entries.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    manifest = entries.join(
        partition_sizes.withColumn("before", partition_offset), "part"
    )
    start = (col("before") + col("start")).alias("start")
    manifest = manifest.select("name", start, "n_tokens")
    manifest.write.parquet((folder / "manifest").path)


def _iter_document_batches(file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
    batch_starts = np.flatnonzero(
        np.diff(file.offsets[:-1] // _TOKENS_PER_READ, prepend=-1)
    )
    for batch_start, batch_end in pairwise([*batch_starts, len(file.doc_ids)]):
        offsets = file.offsets[batch_start : batch_end + 1]
        tokens = file.tokens.between(offsets[0], offsets[-1]).astype("<u4", copy=False)
        token_ids = batches.from_bytes(
            tokens.view(np.uint8), 4 * (offsets - offsets[0])
        )
        columns = [
            file.doc_ids[batch_start:batch_end],
            start + offsets[:-1],
            np.diff(offsets),
        ]
        names = ["doc_id", "start", "n_tokens", "ids"]
        yield pa.record_batch([*columns, token_ids.cast(pa.binary())], names)


def read_token_files(folder: Folder) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds its tokens as
    little-endian unsigned 32-bit integers.
    """
    root = folder.uri()

    def read_partition(record_batches):
        for batch in record_batches:
            for entry in batch.to_pylist():
                yield from _iter_document_batches(
                    TokenFile(f"{root}/{entry['name']}"), entry["start"]
                )

    manifest = folder.spark.read.parquet((folder / "manifest").path)
    num_partitions = max(
        1, min(manifest.count(), 8 * folder.spark.sparkContext.defaultParallelism)
    )
    return manifest.repartition(num_partitions).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
