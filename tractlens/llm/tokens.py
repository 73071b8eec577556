"""Token ids of whole texts, equal to the tokenizer's own, at the cost of one encoding per word.

The tokenizers used here never join characters across a single space, so the
ids of a text are those of its space-separated parts, one after the other.
Arrow finds the distinct parts of a batch of texts, the tokenizer encodes those
that the worker has not seen yet, and Arrow puts the texts together again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# With more bytes than this in known parts, a worker forgets those not in use.
KEPT_BYTES = 24 << 20
# Texts of about this many bytes are encoded at a time.
SLICE_BYTES = 4 << 20
# New parts that the tokenizer gets at a time; it slows down on very long texts.
LEARNT_PARTS = 200

# A part that ends in an ASCII letter and closing marks. No token holds a letter
# and a mark after it, so "word," needs no look of its own.
MARKED = r"(?s)^(?P<stem>.*[A-Za-z])(?P<marks>[.,!?;:]+)$"

# Two white space characters in a row, or one at either end. Such texts are
# left to the tokenizer, as are those that spell out a special token.
ODD_SPACE = r"[\s\pZ\x0B\x1C-\x1F\x{85}]{2}|^[\s\pZ\x0B\x1C-\x1F\x{85}]|[\s\pZ\x0B\x1C-\x1F\x{85}]$"


class TextEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library.

    Ids are stored as unsigned little-endian numbers of ``kind``, the smallest
    type that holds all ids of the vocabulary.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.seen = pa.array([], pa.string())
        self.seen_ids = pa.array([], pa.binary())

    @property
    def kept_bytes(self) -> int:
        return self.seen.nbytes + self.seen_ids.nbytes

    @classmethod
    def of(cls, path: str) -> TextEncoder:
        """This process's encoder; a worker's next tasks go on with its parts.

        Code that travels with a task is gone when the task ends, but modules
        stay loaded, so the encoder is kept in a module of its own.
        """
        kept = vars(sys.modules.setdefault("kept_text_encoder", ModuleType("kept_text_encoder")))
        if kept.get("path") != path:
            kept.update(path=path, encoder=cls(path))
        return kept["encoder"]

    def encode(self, text: str) -> bytes:
        """The ids of one text, by the tokenizer alone."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self.kind).tobytes()

    def encode_all(self, texts: pa.Array, end_id: int) -> pa.Array:
        """The ids of each text and the end id, as binary; null texts count as empty."""
        end = pa.scalar(np.array([end_id], self.kind).tobytes(), pa.binary())
        texts = pc.fill_null(texts, "").cast(pa.string())
        whole = pc.match_substring_regex(texts, ODD_SPACE)
        for special in self.specials:
            whole = pc.or_(whole, pc.match_substring(texts, special))
        # Lines are parted like words; a part that starts a line keeps the line end.
        lists = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), "\n", " \n"),
                                 " ")
        bounds = lists.offsets.to_numpy()
        parts = lists.flatten().dictionary_encode()
        names, places = parts.dictionary, parts.indices.to_numpy().copy()

        # A text's first word has no space before it, so it has ids of its own.
        firsts, first_of = np.unique(places[bounds[:-1]], return_inverse=True)
        places[bounds[:-1]] = len(names) + first_of
        first_ids = [self.encode(p) for p in names.take(pa.array(firsts)).to_pylist()]
        ids = pa.concat_arrays([self._ids_of(names), pa.array(first_ids, pa.binary())])
        joined = ids.take(pa.array(places))
        ends = np.frombuffer(joined.buffers()[1], np.int32)[bounds]
        found = pa.Array.from_buffers(pa.binary(), len(texts),
                                      [None, pa.py_buffer(ends), joined.buffers()[2]])
        found = pc.replace_with_mask(found, whole, pa.array(
            map(self.encode, texts.filter(whole).to_pylist()), pa.binary()))
        return pc.binary_join_element_wise(found, end, b"")

    def _ids_of(self, parts: pa.Array) -> pa.Array:
        """The ids of different parts, each after a space unless it starts a line."""
        marked = pc.extract_regex(parts, MARKED)
        stems = pc.coalesce(pc.struct_field(marked, "stem"), parts).dictionary_encode()
        marks = pc.fill_null(pc.struct_field(marked, "marks"), "").dictionary_encode()
        mark_ids = pa.array(map(self.encode, marks.dictionary.to_pylist()), pa.binary())
        return pc.binary_join_element_wise(self._stem_ids(stems.dictionary).take(stems.indices),
                                           mark_ids.take(marks.indices), b"")

    def _stem_ids(self, stems: pa.Array) -> pa.Array:
        """The ids of different stems, from those seen before where possible."""
        places = pc.index_in(stems, value_set=self.seen)
        new, known = stems.filter(places.is_null()), len(self.seen)
        new_ids = self._learn(new)
        self.seen = pa.concat_arrays([self.seen, new])
        self.seen_ids = pa.concat_arrays([self.seen_ids, new_ids])
        places = pc.replace_with_mask(places, places.is_null(),
                                      pa.array(np.arange(known, len(self.seen), dtype=np.int32)))
        ids = self.seen_ids.take(places)
        if self.kept_bytes > KEPT_BYTES:
            self.seen, self.seen_ids = stems, ids
        return ids

    def _learn(self, parts: pa.Array) -> pa.Array:
        """Encode new parts, many in one go; each token's last character tells whose it is."""
        spaced = pc.if_else(pc.starts_with(parts, "\n"), parts,
                            pc.binary_join_element_wise("", parts, " "))
        sizes = pc.utf8_length(spaced).to_numpy()
        raw, cuts, held = [], [np.zeros(1, np.int64)], 0
        for start in range(0, len(parts), LEARNT_PARTS):
            some = "".join(spaced.slice(start, LEARNT_PARTS).to_pylist())
            encoding = self.tokenizer.encode(some, add_special_tokens=False)
            raw.append(np.array(encoding.ids, self.kind))
            last = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[1::2]
            ends = np.cumsum(sizes[start:start + LEARNT_PARTS])
            cuts.append(held + np.searchsorted(last, ends, "right"))
            held += len(last)
        ends = np.concatenate(cuts) * np.dtype(self.kind).itemsize
        return pa.Array.from_buffers(pa.binary(), len(parts), [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(b"".join(raw))])


def encode_batch(batch: pa.RecordBatch, path: str, end_id: int) -> Iterator[tuple]:
    """Slices of a batch of (doc_id, text): the doc_ids, and the ids of the texts."""
    encoder = TextEncoder.of(path)
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(batch)]):
        part = batch.slice(start, stop - start)
        yield part.column(0), encoder.encode_all(part.column(1), end_id)
        # Idle workers live on beside the tasks of later stages.
        pa.default_memory_pool().release_unused()


def id_type(path: str) -> str:
    """The type of number in which the ids of a tokenizer file are stored."""
    return TextEncoder.of(path).kind
