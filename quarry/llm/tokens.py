"""Fast encoding of many texts with the files of public tokenizers."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD, SOLID = 1, 2
SPACE_MARK = "\u2581"  # how a piece writes a space


def _ending_characters() -> np.ndarray:
    """What surely ends with each pair of UTF-8 bytes: a letter or digit (WORD), or at least
    no white space (SOLID). Letters are told for ASCII and Latin-1 only."""
    found = np.full((256, 256), SOLID, np.uint8)
    found[:, :0x21] = found[:, 0x7F] = 0
    for first, last in ((0xC2, 0x85), (0xC2, 0xA0), (0x9A, 0x80), (0xA0, 0x8E), (0x81, 0x9F)):
        found[first, last] = 0
    found[0x80, [*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF]] = 0
    found[:, [c for c in range(128) if chr(c).isalnum()]] |= WORD
    found[0xC3, [c for c in range(0x80, 0xC0) if c not in (0x97, 0xB7)]] |= WORD
    return found.ravel()


def _starting_characters() -> np.ndarray:
    """What a text may be cut in front of: white space after SOLID, ASCII marks after WORD."""
    found = np.zeros(256, np.uint8)
    found[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = WORD
    found[[0x20, *range(0x09, 0x0E)]] = SOLID
    return found


ENDING, STARTING = _ending_characters(), _starting_characters()


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of an array, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]


def _binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each value of a large binary array ends, after a 0, and the bytes of all of them."""
    _, offsets, data = values.buffers()
    edges = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    return edges - edges[0], np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]]


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Token ids of whole texts by a byte-level BPE file, the same as encoding each text at once.

    The tokenizer first splits a text into words, and it always does so between a letter or
    digit and a mark, and in front of white space. Texts are cut at these places, and since
    the pieces repeat, the ids of at most ``remembered`` of them are kept. Strings of special
    tokens written out in a text stand for these tokens, or, if ``plain``, are ordinary text.
    """

    def __init__(self, tokenizer_file: str, plain: bool = False, remembered: int = 400_000) -> None:
        self.remembered = remembered
        self.special: list[str] = []
        self._load(tokenizer_file, plain)
        self.type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.known = pa.array([], pa.large_binary())
        self.known_ids, self.known_sizes = np.zeros(0, self.type), np.zeros(0, np.int64)

    def _load(self, tokenizer_file: str, plain: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = plain
        if not plain:
            self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = self.tokenizer.get_vocab_size()

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Whether the text may be cut in front of each byte but the first."""
        before = data[:-1].astype(np.uint16)
        before[1:] |= data[:-2].astype(np.uint16) << 8
        return (ENDING[before] & STARTING[data[1:]]) != 0

    def _encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        found = self.tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)
        return [e.ids for e in found]

    def _encode_new(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after another, and how many each piece has.

        A string for each piece would cost more than its encoding, so pieces are strung together
        wherever a text may be cut between them. The bytes that the ids stand for then tell
        which are whose. Where they differ from the text, each piece is encoded by itself.
        """
        edges, data = _binary(pieces)
        joined = self.cuts(data)[edges[1:-1] - 1]
        joined[255::256] = False
        bounds = edges[np.concatenate([[0], np.flatnonzero(~joined) + 1, [len(pieces)]])].tolist()
        raw = data.tobytes()
        lists = self._encode_pieces([raw[a:b] for a, b in itertools.pairwise(bounds)])
        ids = np.fromiter(itertools.chain.from_iterable(lists), self.type)
        ends, spelled = _binary(self.spellings.take(pa.array(ids)))
        if np.array_equal(spelled, data) and not any(s.encode() in raw for s in self.special):
            return ids, np.diff(np.searchsorted(ends, edges))
        lists = self._encode_pieces(pieces.to_pylist())
        return np.fromiter(itertools.chain.from_iterable(lists), self.type), np.fromiter(map(len, lists), np.int64)

    def _ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where in it those of each distinct piece start and how many they are.

        Only new pieces are encoded. When the memory is full, it keeps the pieces asked for last.
        """
        row = pc.index_in(pieces, self.known)
        missing = row.is_null().to_numpy(zero_copy_only=False)
        new = pieces.filter(row.is_null())
        found = [self._encode_new(new.slice(k, 20_000)) for k in range(0, len(new), 20_000)]  # what the libraries return takes much room
        ids = np.concatenate([self.known_ids, *(i for i, _ in found)])
        sizes = np.concatenate([self.known_sizes, *(n for _, n in found)])
        row = row.fill_null(0).to_numpy().astype(np.int64)
        row[missing] = len(self.known) + np.arange(len(new))
        starts = np.cumsum(sizes) - sizes
        everything = pa.concat_arrays([self.known, new])
        kept = np.arange(len(sizes)) if len(sizes) <= self.remembered else row[: self.remembered]
        kept = kept[pc.less(pc.binary_length(everything), 64).to_numpy(zero_copy_only=False)[kept]]
        if len(kept) != len(self.known):
            self.known, self.known_sizes = everything.take(pa.array(kept)), sizes[kept]
            self.known_ids = _gather(ids, starts[kept], sizes[kept])
        return ids, starts[row], sizes[row]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """An array of ids for each text; a null text is empty."""
        marked = {k for k, t in enumerate(texts) if t and any(s in t for s in self.special)}
        if marked:
            rest = self.encode([None if k in marked else t for k, t in enumerate(texts)])
            whole = lambda t: np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, self.type)
            return [whole(t) if k in marked else r for k, (t, r) in enumerate(zip(texts, rest, strict=True))]
        raw = [(t or "").encode() for t in texts]
        ends = np.cumsum([0, *map(len, raw)])
        data = np.frombuffer(b"".join(raw), np.uint8)
        if not len(data):
            return [np.zeros(0, self.type) for _ in texts]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.cuts(data)
        cut[ends] = True
        edges = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        ids, starts, sizes = self._ids(pieces.dictionary)
        order = pieces.indices.to_numpy()
        found = _gather(ids, starts[order], sizes[order])
        stops = np.append(0, np.cumsum(sizes[order]))
        bounds = stops[np.searchsorted(edges, ends)]
        return [found[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def _spell(self) -> list[bytes]:
        """The bytes of every token. The vocabulary writes each byte as a character of its own."""
        from tokenizers.pre_tokenizers import ByteLevel

        letters = "".join(map(chr, range(0x800))) + "".join(chr(c) for c in range(0x800, 0x110000, 0x400) if not 0xD800 <= c < 0xE000)
        written = "".join(w for w, _ in ByteLevel(add_prefix_space=False).pre_tokenize_str(letters))
        byte_of = dict(zip(written, letters.encode(), strict=True))
        found = [b""] * self.size
        for token, number in self.tokenizer.get_vocab().items():
            found[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        return found

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes that each token id stands for."""
        return pa.array(self._spell(), pa.large_binary())

    @cache
    def names(self, closing: str) -> pa.Array:
        """Each id in decimal, first followed by a comma, then by ``closing``."""
        return pa.array([f"{k}{mark}" for k in range(self.size) for mark in (",", closing)], pa.large_binary())


class PieceEncoder(Encoder):
    """Token ids by a SentencePiece BPE model that puts a space in front of each text.

    Texts handed to ``encode`` begin with that space. They are cut in front of spaces that
    follow another character, for no piece of such a model reaches over these places, and in
    front of line feeds, if the model only has them as single bytes.
    """

    def _load(self, tokenizer_file: str, plain: bool) -> None:
        from sentencepiece import SentencePieceProcessor

        self.tokenizer = SentencePieceProcessor(model_file=tokenizer_file)
        self.size = self.tokenizer.get_piece_size()
        self.space = self.tokenizer.piece_to_id(SPACE_MARK)
        self.lone_feeds = not any("\n" in self.tokenizer.id_to_piece(k) for k in range(self.size))

    def cuts(self, data: np.ndarray) -> np.ndarray:
        found = (data[1:] == 0x20) & (data[:-1] != 0x20)
        return found | (data[1:] == 0x0A) if self.lone_feeds else found

    def _encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        # the model adds the space that a piece begins with; in front of a line feed it is one id too many
        found = self.tokenizer.encode([p.removeprefix(b" ").decode() for p in pieces], num_threads=1)
        return [[self.space] if p == b" " else ids[1:] if p[0] == 0x0A else ids for p, ids in zip(pieces, found, strict=True)]

    def _spell(self) -> list[bytes]:
        pieces = [self.tokenizer.id_to_piece(k) for k in range(self.size)]
        return [bytes([int(p[3:5], 16)]) if self.tokenizer.is_byte(k) else p.replace(SPACE_MARK, " ").encode() for k, p in enumerate(pieces)]


def text_batches(rows: Iterator[tuple], characters: int = 1_000_000) -> Iterator[list[tuple]]:
    """Rows that end with a text, in lists of about so many characters: words repeat within a
    large batch, and each is looked up once."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += len(row[-1] or "") + 1
        if size > characters:
            yield some
            some, size = [], 0
    if some:
        yield some


def new_encoder(tokenizer_file: str, plain: bool = False, remembered: int = 400_000) -> Encoder:
    """An encoder for a SentencePiece model (``.model``) or a byte-level BPE file."""
    kind = PieceEncoder if tokenizer_file.endswith(".model") else Encoder
    return kind(tokenizer_file, plain, remembered)


@cache
def encoder(tokenizer_file: str, plain: bool = False) -> Encoder:
    """One encoder for each worker process and file, so later tasks find words already known."""
    return new_encoder(tokenizer_file, plain)
