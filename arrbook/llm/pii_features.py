"""Build the skip-chain model's input graph from texts: token features, chain edges and skip edges.

Features encode a token's shape, cue word class and surrounding punctuation, never its spelling. The model
therefore generalizes to names and languages that it was not trained on.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arrbook.llm.skip_chain import TokenGraph
from arrbook.llm.tasks import sizes_to_offsets
from arrbook.llm.words import TokenizedTexts

# Context words that precede or accompany PII, in English, German, French and Spanish.
CUE_WORDS = {
    "title": "mr mrs ms miss mx dr prof sir herr frau monsieur madame mme señor señora sr sra",
    "greeting": "dear hello hi liebe lieber cher chère estimado estimada",
    "closing": "regards sincerely faithfully grüße grüßen cordialement atentamente saludos",
    "byline": "written posted edited submitted geschrieben écrit escrito",
    "agent": "by von par por",
    "naming": "name named surname contact author patient signed nom nombre appelle llamo heiße",
    "copula": "is was ist est",
    "street": "street road rd avenue ave lane drive boulevard blvd square straße strasse weg platz",
    "street_first": "rue calle avenida",
    "residence": "address lives living resides adresse wohnt habite dirección vive",
    "birth": "born birth birthday dob geboren née naissance nacido nacida",
    "month": "january february march april may june july august september october november december",
    "document": "passport ssn iban security insurance taxpayer reisepass passeport pasaporte dni",
    "number": "number no nr id nummer numéro número",
    "function": "a an and at for from in it of on that the this to us we with der die das und le la les de el y",
}
# Token shape patterns. The last matching pattern takes precedence; unmatched tokens get shape 0.
_SHAPE_PATTERNS = {
    "mixed": r"\d",
    "lower": r"^\p{Ll}+$",
    "capitalized": r"^\p{Lu}\pL+$",
    "upper": r"^\p{Lu}+$",
    "initial": r"^\p{Lu}$",
    "long_number": r"^\d+$",
    "four_digits": r"^\d{4}$",
    "three_digits": r"^\d{3}$",
    "small_number": r"^\d\d?$",
}
# Gaps (separators between tokens) are classified by first character, with single- and multi-character lookups.
_GAP_CLASSES = ("other", "space", "dot", "at", "dash", "stop", "comma", "colon", "line")
_SINGLE_CHAR_GAPS = {
    " ": "space",
    ".": "dot",
    "_": "dot",
    "@": "at",
    "-": "dash",
    "/": "dash",
    "'": "dash",
}
_MULTI_CHAR_GAPS = {
    " ": "space",
    ".": "stop",
    "!": "stop",
    "?": "stop",
    ",": "comma",
    ":": "colon",
}

# Each template is a feature cross of (attribute, relative token offset) pairs. A token's gap is the one after it.
_FEATURE_TEMPLATES = (
    (("cue", 0), ("shape", 0)),
    (("shape", 0), ("gap", -1), ("gap", 0), ("gap", 1)),
    (("shape", 0), ("cue", -1), ("gap", -1)),
    (("shape", 0), ("cue", 1), ("gap", 0)),
    (("shape", 0), ("cue", -1), ("cue", -2)),
    (("shape", 0), ("shape", 1), ("cue", 2)),
    (("shape", 0), ("shape", -1), ("gap", -1)),
    (("shape", 0), ("shape", 1), ("gap", 0)),
)
_CARDINALITIES = {
    "cue": len(CUE_WORDS) + 1,
    "shape": len(_SHAPE_PATTERNS) + 1,
    "gap": len(_GAP_CLASSES),
}
_CONTEXT_RADIUS = 2
N_FEATURES = sum(
    math.prod(_CARDINALITIES[name] for name, _ in template)
    for template in _FEATURE_TEMPLATES
)

_CUE_INDEX = {name: index for index, name in enumerate(CUE_WORDS, 1)}
_SHAPE_INDEX = {name: index for index, name in enumerate(_SHAPE_PATTERNS, 1)}
_GAP_INDEX = {name: index for index, name in enumerate(_GAP_CLASSES)}
_WORD_TO_CUE = {
    word: _CUE_INDEX[name]
    for name, words in CUE_WORDS.items()
    for word in words.split()
}


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into alphanumeric tokens, replacing each other non-ASCII character with one ASCII character."""
    normalized = pc.replace_substring_regex(texts, r"[^\x00-\x7F\PZ]", " ")
    return TokenizedTexts(
        pc.replace_substring_regex(normalized, r"[^\x00-\x7F\pL\pM\pN]", "'"),
        keep_case=True,
    )


def build_token_graph(tokens: TokenizedTexts) -> TokenGraph:
    """Build the token graph. Skip edges link tokens that are equal ignoring case and accents."""
    lower_vocab = pc.utf8_lower(tokens.vocabulary)
    vocab_shapes = np.zeros(len(lower_vocab), np.int16)
    for name, pattern in _SHAPE_PATTERNS.items():
        vocab_shapes[
            pc.match_substring_regex(tokens.vocabulary, pattern).to_numpy(
                zero_copy_only=False
            )
        ] = _SHAPE_INDEX[name]
    cue_word_indices = (
        pc.index_in(lower_vocab, pa.array(_WORD_TO_CUE, lower_vocab.type))
        .fill_null(-1)
        .to_numpy()
    )
    cue = np.array([*_WORD_TO_CUE.values(), 0], np.int16)[cue_word_indices][tokens.ids]
    shape = vocab_shapes[tokens.ids]
    gap = _classify_gaps(tokens)

    is_abbreviation = (
        (cue == _CUE_INDEX["title"])
        | (cue == _CUE_INDEX["number"])
        | (shape == _SHAPE_INDEX["initial"])
    )
    # Keep the chain edge across the line break after a closing such as "Regards", since the signature follows it.
    is_sign_off = (cue == _CUE_INDEX["closing"]) & (
        np.diff(tokens.text_of, append=-1) == 0
    )
    has_chain_edge = np.where(
        gap == _GAP_INDEX["line"],
        is_sign_off,
        (gap != _GAP_INDEX["stop"]) | is_abbreviation,
    )
    is_email_part = (shape == _SHAPE_INDEX["lower"]) & (
        (gap == _GAP_INDEX["dot"]) | (gap == _GAP_INDEX["at"])
    )
    has_entity_shape = np.isin(
        shape,
        [
            _SHAPE_INDEX[name]
            for name in ("mixed", "capitalized", "upper", "long_number")
        ],
    )
    mentions, has_skip_edge = _build_skip_edges(
        tokens,
        lower_vocab,
        np.flatnonzero((has_entity_shape | is_email_part) & (cue == 0)),
    )
    return TokenGraph(
        _features(has_chain_edge, cue=cue, shape=shape, gap=gap),
        has_chain_edge[:-1],
        mentions,
        has_skip_edge,
    )


def _classify_gaps(tokens: TokenizedTexts) -> np.ndarray:
    """Return the class of the gap after each token. The last token of a text is followed by a line break."""
    gap_lookup = np.zeros((2, 256), np.int16)
    for row, gaps in enumerate((_SINGLE_CHAR_GAPS, _MULTI_CHAR_GAPS)):
        gap_lookup[row, [ord(character) for character in gaps]] = [
            _GAP_INDEX[name] for name in gaps.values()
        ]
    data = np.frombuffer(tokens.data, np.uint8)
    is_multi_char = np.append(tokens.starts, len(data))[1:] - tokens.ends > 1
    gap = gap_lookup[is_multi_char.view(np.uint8), data[tokens.ends]]
    line_end_indices = (
        np.searchsorted(tokens.starts, np.flatnonzero(data == ord("\n"))) - 1
    )
    gap[line_end_indices[line_end_indices >= 0]] = _GAP_INDEX["line"]
    return gap


def _build_skip_edges(
    tokens: TokenizedTexts, lower_vocab: pa.Array, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the candidate tokens that repeat within their text, ignoring case and accents.

    Returns their indices, grouped by text and normalized token, and a mask of the adjacent pairs that share a group.
    """
    unique_ids, inverse = np.unique(tokens.ids[candidates], return_inverse=True)
    unaccented = pc.replace_substring_regex(
        pc.utf8_normalize(lower_vocab.take(unique_ids), "NFD"), r"\pM", ""
    )
    keys = (
        tokens.text_of[candidates] << 32
        | unaccented.dictionary_encode().indices.to_numpy()[inverse]
    )
    order = np.argsort(keys, kind="stable")
    keys, candidates = keys[order], candidates[order]
    is_repeated = (np.diff(keys, prepend=-1) == 0) | (np.diff(keys, append=-1) == 0)
    return candidates[is_repeated], np.diff(keys[is_repeated]) == 0


def _features(has_chain_edge: np.ndarray, **attributes: np.ndarray) -> list[np.ndarray]:
    """Return each template's feature index per token. Padding stops features from crossing sentence boundaries."""
    positions = sizes_to_offsets(np.where(has_chain_edge, 1, 1 + _CONTEXT_RADIUS))
    positions, length, padded = positions[:-1], positions[-1], {}
    for name, values in attributes.items():
        padded[name] = np.full(
            length + 2 * _CONTEXT_RADIUS,
            _GAP_INDEX["line"] if name == "gap" else 0,
            np.int32,
        )
        padded[name][positions + _CONTEXT_RADIUS] = values
    features, base_index = [], 0
    for template in _FEATURE_TEMPLATES:
        feature_index = 0
        for name, offset in template:
            feature_index = (
                feature_index * _CARDINALITIES[name]
                + padded[name][_CONTEXT_RADIUS + offset :][:length]
            )
        features.append(feature_index[positions] + base_index)
        base_index += math.prod(_CARDINALITIES[name] for name, _ in template)
    return features
