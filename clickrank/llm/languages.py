"""Language of every text, with spans for texts that mix languages.

Words are scored one by one: the letters' script first narrows the languages to
those written in it, then three-byte sequences tell these apart.  The labels of
a text's words are those of the best path through the scores, where each
change of language costs a penalty (Viterbi), so that a single foreign-looking
word doesn't start a span.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.chunks import text_chunks
from clickrank.llm.storage import text_of
from clickrank.llm.word_hashes import find_words

UNDETERMINED = "und"
BUCKETS = 1 << 16
CHUNK_TEXTS = 500
BATCH_BYTES = 6 * 2**20  # of texts that advance side by side on their best paths
PIECE_WORDS = 1 << 14  # of a long text, which advance like a text of their own
# First bytes of UTF-8 sequences, by the script of most letters they begin.  A word with several has the last of them.
SCRIPTS = {
    "Other": [(0xDC, 0xDF), (0xEE, 0xF4)],
    "Latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC2, 0xCB)],
    "Greek": [(0xCC, 0xCF)],
    "Cyrillic": [(0xD0, 0xD3)],
    "Armenian and Hebrew": [(0xD4, 0xD7)],
    "Arabic": [(0xD8, 0xDB)],
    "Indic and other": [(0xE0, 0xE2)],
    "Kana": [(0xE3, 0xE3)],
    "Han": [(0xE4, 0xE9)],
    "Hangul": [(0xEA, 0xED)],
}
_SCRIPT_OF = np.zeros(256, np.uint8)  # 0: none
for _number, _ranges in enumerate(SCRIPTS.values(), 1):
    for _first, _last in _ranges:
        _SCRIPT_OF[_first : _last + 1] = _number


def _sequences(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes around each position."""
    padded = np.concatenate(([32], data, [32])).astype(np.uint32)
    code = (padded[:-2] << np.uint32(16)) | (padded[1:-1] << np.uint32(8)) | padded[2:]
    return (code * np.uint32(2654435769)) >> np.uint32(16)


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _word_scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The script of each word's letters; 0 for a word without any."""
    if not len(starts):
        return np.zeros(0, np.uint8)
    scripts = _SCRIPT_OF[data]
    for first, last, size in ((0xC2, 0xDF, 2), (0xE0, 0xEF, 3), (0xF0, 0xF4, 4)):
        at = np.flatnonzero((data >= first) & (data <= last))
        point = data[at].astype(np.int32) & (0x7F >> size)
        for i in range(1, size):
            point = (point << 6) | (data[at + i] & 0x3F)
        scripts[at[~_letters()[point]]] = 0
    return np.maximum.reduceat(scripts, starts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (text, lang): how often each language has each sequence, and each script (as negative buckets)."""
    totals: dict[str, np.ndarray] = {}
    for batch in text_chunks(batches):
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            texts = batch.column("text").filter(pa.array(langs == lang))
            total = totals.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64))
            found = find_words(texts)
            total[:BUCKETS] += np.bincount(_sequences(found.data), minlength=BUCKETS)
            total[BUCKETS:] += np.bincount(_word_scripts(found.data, found.starts), minlength=len(SCRIPTS) + 1)
    for lang, total in totals.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(total[at])], ["lang", "bucket", "n"]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of sequences per language, and which scripts each language is written in."""

    languages: tuple[str, ...]
    scores: np.ndarray
    written_in: np.ndarray


def learn_languages(labelled: DataFrame, *, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from all rows that have both a text and a language.

    Counts are summed per task before they are shuffled.  At most 65,546 of them
    reach the driver per language.
    """
    rows = labelled.select(
        F.col(f"`{text_column}`").alias("text"), F.col(f"`{language_column}`").cast("string").alias("lang")
    ).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.mapInArrow(_count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    languages = tuple(sorted(set(table.column("lang").to_pylist())))
    total = np.zeros((len(languages), BUCKETS + len(SCRIPTS) + 1))
    if languages:
        rank = {lang: i for i, lang in enumerate(languages)}
        at = np.array([rank[x] for x in table.column("lang").to_pylist()])
        total[at, table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    seen, scripts = total[:, :BUCKETS] + 0.5, total[:, BUCKETS:]
    scores = np.log(seen / seen.sum(axis=1, keepdims=True)).T.astype(np.float32)
    share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, np.ascontiguousarray(scores), (share >= 0.01).T)


def _side_by_side(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of pieces, longest first, and how many of them have a first, second, ... word."""
    order = np.argsort(-counts, kind="stable")
    return order, np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), side="right")


def _paths(scores: np.ndarray, bounds: np.ndarray, penalty: float, before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Each word's label on its piece's best path.

    ``before`` is the label of the word before each piece and ``last`` that of
    its last word; -1 leaves them open.
    """
    order, active = _side_by_side(np.diff(bounds))
    starts, before, last = bounds[:-1][order], before[order], last[order]
    came_from = np.zeros(scores.shape, np.int8 if scores.shape[1] < 128 else np.int32)
    own = np.arange(scores.shape[1])
    best = np.where((before[:, None] < 0) | (before[:, None] == own), 0, -penalty).astype(np.float32)
    for step, n in enumerate(active):
        now = best[:n]
        if step:
            top = now.argmax(axis=1)
            changed = now[np.arange(n), top][:, None] - penalty
            change = changed > now
            came_from[starts[:n] + step] = np.where(change, top[:, None], own)
            now = np.where(change, changed, now)
            now -= now.max(axis=1, keepdims=True)
        best[:n] = now + scores[starts[:n] + step]
    labels = np.zeros(len(scores), np.int64)
    state = np.where(last < 0, best.argmax(axis=1), last)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        labels[at] = state[:n]
        if step:
            state[:n] = came_from[at, state[:n]]
    return labels


def _ways_through(scores: np.ndarray, starts: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Per piece, the best score from each label before it to each label of its last word, less one constant."""
    order, active = _side_by_side(counts)
    starts, n_labels = starts[order], scores.shape[1]
    best = np.tile((np.eye(n_labels, dtype=np.float32) - 1) * np.float32(penalty), (len(starts), 1, 1))
    for step, n in enumerate(active):
        now = best[:n]
        if step:
            now = np.maximum(now, now.max(axis=2, keepdims=True) - penalty)
            now -= now.max(axis=(1, 2), keepdims=True)
        best[:n] = now + scores[starts[:n] + step][:, None]
    ways = np.empty_like(best)
    ways[order] = best
    return ways


def _labels_at_ends(ways: np.ndarray) -> list[int]:
    """The labels of the last words of a text's pieces on the best path through all of them."""
    best, came_from = ways[0].max(axis=0), []
    for way in ways[1:]:
        through = best[:, None] + way
        came_from.append(through.argmax(axis=0))
        best = through.max(axis=0)
        best -= best.max()
    labels = [int(best.argmax())]
    for label_before in reversed(came_from):
        labels.append(int(label_before[labels[-1]]))
    return labels[::-1]


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float, *, piece_words: int = PIECE_WORDS) -> np.ndarray:
    """For each word its label on its text's best path.

    Texts advance side by side, word by word.  Longer texts are cut into pieces
    that do so as well: first the best ways through each piece are found for
    every label before it, which settles the labels where pieces meet.
    """
    n_pieces = np.maximum(-(-np.diff(bounds) // piece_words), 1)
    first = np.concatenate(([0], np.cumsum(n_pieces)))
    text = np.repeat(np.arange(len(n_pieces)), n_pieces)
    cuts = np.append(bounds[text] + (np.arange(len(text)) - first[text]) * piece_words, bounds[-1])
    before, last = np.full((2, len(text)), -1)
    several = np.flatnonzero(n_pieces[text] > 1)
    ways = _ways_through(scores, cuts[several], np.diff(cuts)[several], penalty)
    at = 0
    for i in np.flatnonzero(n_pieces > 1):
        last[first[i] : first[i + 1]] = _labels_at_ends(ways[at : at + n_pieces[i]])
        before[first[i] + 1 : first[i + 1]] = last[first[i] : first[i + 1] - 1]
        at += n_pieces[i]
    return _paths(scores, cuts, penalty, before, last)


def _has_letters(text: str) -> bool:
    return any(map(str.isalpha, text))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel, penalty: float) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, ``text``, by language, score and spans."""
    names = np.array([*model.languages, UNDETERMINED], object)
    for batch in text_chunks(batches, BATCH_BYTES):
        texts, scores, weights, counts = batch.columns[-1], [], [], []
        for at in range(0, len(texts), CHUNK_TEXTS):
            found = find_words(texts.slice(at, CHUNK_TEXTS))
            counts.append(found.counts)
            if len(found.starts):
                per_byte = model.scores[_sequences(found.data)]
                word = np.add.reduceat(per_byte, found.starts, axis=0)
                scripts = _word_scripts(found.data, found.starts)
                word[~model.written_in[scripts] & (scripts > 0)[:, None]] -= 50
                word[scripts == 0] = 0  # digits and signs have no language
                scores.append(word)
                weights.append(np.where(scripts > 0, found.lengths, 0))
        bounds = np.concatenate(([0], np.cumsum(np.concatenate(counts)))).astype(np.int64) if counts else np.zeros(1, np.int64)
        n_languages = len(model.languages)
        word_scores = np.concatenate(scores) if scores else np.zeros((0, max(n_languages, 1)), np.float32)
        weight = np.concatenate(weights) if weights else np.zeros(0, np.int64)
        labels = best_path(word_scores, bounds, penalty) if n_languages else np.zeros(len(weight), np.int64)
        text_no = np.repeat(np.arange(len(texts)), np.diff(bounds))
        held = np.bincount(text_no * max(n_languages, 1) + labels, weight, len(texts) * max(n_languages, 1)).reshape(len(texts), -1)
        total = held.sum(axis=1)
        choice = held.argmax(axis=1)
        for i in range(len(texts)):
            if not n_languages or not _has_letters(texts[i].as_py() or ""):
                choice[i], total[i] = n_languages, 0
        share = np.where(total > 0, held.max(axis=1, initial=0) / np.maximum(total, 1), 0.0)
        new_span = np.ones(len(labels), bool)
        new_span[1:] = (labels[1:] != labels[:-1]) | (text_no[1:] != text_no[:-1])
        begins = np.flatnonzero(new_span)
        span_bounds = np.searchsorted(begins, bounds).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [pa.array((begins - bounds[text_no[begins]]).astype(np.int64)), pa.array(names[labels[begins]], pa.string())], ["first_word", "lang"]
        )
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(names[choice], pa.string()), pa.array(share), pa.ListArray.from_arrays(span_bounds, spans)],
            [*batch.schema.names[:-1], "lang_pred", "score", "spans"],
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text", penalty: float = 12.0
) -> DataFrame:
    """One row ``(id, lang_pred, score, spans)`` per row of ``docs``, from the text alone.

    ``lang_pred`` is the language that holds most of the text, ``score`` its
    share, and ``spans`` lists the language changes with each span's first word
    (from 0).  Null text, and text without a letter, is ``und`` with score 0.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        lambda batches: _predict(batches, model, penalty),
        f"id {kind}, lang_pred string, score double, spans array<struct<first_word: bigint, lang: string>>",
    )
