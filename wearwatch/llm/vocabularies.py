"""Readers for the vocabulary files of public tokenizers. They run once, on the driver."""

import base64
import json
import os
from pathlib import Path

from wearwatch.llm.byte_pairs import BytePairModel

_WORD_START = "▁"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_rank_file(path: str) -> BytePairModel:
    """Read a ``.tiktoken`` file. Two tokens merge if their concatenation is also a token, lowest rank first."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    token_ids = {base64.b64decode(token): int(rank) for token, rank in lines}
    merges = [
        (token_ids[token[:split]], token_ids[token[split:]], rank, rank)
        for token, rank in token_ids.items()
        for split in range(1, len(token))
        if token[:split] in token_ids and token[split:] in token_ids
    ]
    return BytePairModel(token_ids, merges, whole_pieces=True)


def _build_byte_decoder() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Printable bytes encode as themselves, others as code points from 256."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def read_tokenizer_json(path: str) -> BytePairModel:
    """Read a byte-level BPE file from the ``tokenizers`` library. Special tokens are treated as ordinary text."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or not is_byte_level
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    byte_decoder = _build_byte_decoder()
    vocabulary = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [
        (vocabulary[a], vocabulary[b], rank, vocabulary[a + b])
        for rank, (a, b) in enumerate(pairs)
    ]
    token_ids = {
        bytes(byte_decoder[char] for char in token): token_id
        for token, token_id in vocabulary.items()
    }
    return BytePairModel(
        token_ids, merges, whole_pieces=bool(model.get("ignore_merges"))
    )


def read_word_pieces(path: str) -> tuple[list[str], list[str]]:
    """Read a vocabulary's word-initial pieces and continuation pieces.

    The file is either a SentencePiece ``.model`` or a list with one piece per line and ``##`` before continuations.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        pieces = model.id_to_piece(normal_ids)
        initial = [
            piece[1:]
            for piece in pieces
            if piece.rfind(_WORD_START) == 0 and len(piece) > 1
        ]
        return initial, [piece for piece in pieces if _WORD_START not in piece]
    pieces = [
        piece for piece in Path(path).read_text(encoding="utf-8").split("\n") if piece
    ]
    initial = [piece for piece in pieces if not piece.startswith("##")]
    return initial, [
        piece[2:] for piece in pieces if piece.startswith("##") and len(piece) > 2
    ]
