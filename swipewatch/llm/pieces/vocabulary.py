"""Load a SentencePiece model as weights for a segmentation lattice."""

from itertools import pairwise

import ahocorasick
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from swipewatch.llm.tasks import BoundedCache

SPACE = "▁"
START = -1
NEG_INF = float("-inf")
PAIR_CACHE_SIZE = 340_000

_PIECE_TYPE = ModelProto.SentencePiece


class Vocabulary:
    """The pieces of a unigram or BPE model and the rules for scoring a segmentation.

    A unigram model assigns each piece a log probability. BPE scores are merge priorities and cannot be meaningfully
    summed. However, a segmentation matches BPE if and only if re-encoding each pair of adjacent pieces in isolation
    yields the same pair. BPE pieces therefore have zero weight, and ``may_follow`` rejects all other transitions.
    For both model types, the best path is the segmentation that the model defines.
    """

    def __init__(self, serialized: bytes):
        model = ModelProto.FromString(serialized)
        model_type = model.trainer_spec.model_type
        self.texts = [piece.piece for piece in model.pieces]
        kinds = [piece.type for piece in model.pieces]
        self._scores = {
            piece.piece: piece.score
            for piece in model.pieces
            if piece.type == _PIECE_TYPE.NORMAL
        }
        self.alphabet = frozenset(text for text in self._scores if len(text) == 1)
        if (
            model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or model.trainer_spec.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "only unigram and BPE models that put spaces before words are supported"
            )
        if {_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED} & set(
            kinds
        ) or not self.alphabet.issuperset("".join(self._scores)):
            raise ValueError(
                "models with user-defined or unused pieces, or an incomplete alphabet, are not supported"
            )

        self.longest = max(map(len, self._scores))
        self.joined_pairs = frozenset(
            left + right for text in self._scores for left, right in pairwise(text)
        )
        self.pieces_span_words = any(
            SPACE in text.lstrip(SPACE) for text in self._scores
        )
        self.adds_space = model.normalizer_spec.add_dummy_prefix
        self.unknown_id = kinds.index(_PIECE_TYPE.UNKNOWN)
        self.byte_ids = {
            int(self.texts[i][1:-1], 16): i
            for i, kind in enumerate(kinds)
            if kind == _PIECE_TYPE.BYTE
        }
        self.surfaces = [
            _decode_piece(text, kind, model.trainer_spec.unk_surface)
            for text, kind in zip(self.texts, kinds)
        ]
        self.may_follow = (
            BoundedCache(self._survives_merging, PAIR_CACHE_SIZE)
            if model_type == TrainerSpec.BPE
            else None
        )

        self.matcher = ahocorasick.Automaton()
        for piece_id, (text, kind) in enumerate(zip(self.texts, kinds)):
            if kind == _PIECE_TYPE.NORMAL:
                self.matcher.add_word(
                    text,
                    (
                        piece_id,
                        len(text),
                        self._scores[text] if self.may_follow is None else 0.0,
                    ),
                )
        self.matcher.make_automaton()

    def _survives_merging(self, pair: tuple[int, int]) -> bool:
        expected = [self.texts[piece_id] for piece_id in pair if piece_id != START]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            priorities = [
                self._scores.get(left + right, NEG_INF)
                for left, right in pairwise(symbols)
            ]
            if (max_priority := max(priorities)) == NEG_INF:
                break
            i = priorities.index(max_priority)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == expected


def _decode_piece(text: str, kind: int, unk_surface: str) -> bytes:
    """Return the bytes that a piece decodes to."""
    if kind == _PIECE_TYPE.BYTE:
        return bytes([int(text[1:-1], 16)])
    return (
        {_PIECE_TYPE.CONTROL: "", _PIECE_TYPE.UNKNOWN: unk_surface}
        .get(kind, text.replace(SPACE, " "))
        .encode()
    )
