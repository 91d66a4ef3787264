"""Languages of texts and of the spans within them.

Every word is scored under each language by its letter triples.  The script
of a word narrows the languages it can be in, and a Viterbi path with a
penalty for each switch turns the scores into spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosspanel.llm.text_blocks import LOWER, Block, byte_set, char_positions, split_words, text_blocks

TRIPLES = 1 << 16
#: First code points of script ranges (Unicode blocks); what lies between them is no known script.
SCRIPTS = (
    (0x0041, "Latin"), (0x0250, ""), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0780, ""), (0x0900, "Devanagari"), (0x0980, "Bengali"),
    (0x0A00, ""), (0x0B80, "Tamil"), (0x0C00, ""), (0x0E00, "Thai"), (0x0E80, ""), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, ""), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, ""),
    (0x3040, "Kana"), (0x3100, ""), (0x3400, "Han"), (0xA000, ""), (0xAC00, "Hangul"), (0xD7B0, ""),
    (0xF900, "Han"), (0xFB00, ""),
)
NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_STARTS = np.array([0] + [start for start, _ in SCRIPTS])
SCRIPT_OF = np.array([NAMES.index("")] + [NAMES.index(name) for _, name in SCRIPTS])

LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
FOLD = np.where(LETTERS, LOWER, 0x20).astype(np.uint8)
#: Characters between words, by the first two bytes of their UTF-8 form and their length: signs of
#: Latin-1, punctuation and symbols from U+2000 to U+2BFF, CJK punctuation, variation selectors, emoji.
SIGNS = ((0xC2, 0x80, 0xA9, 2), (0xC2, 0xAB, 0xB4, 2), (0xC2, 0xB6, 0xB9, 2), (0xC2, 0xBB, 0xBF, 2),
         (0xE2, 0x80, 0xAF, 3), (0xE3, 0x80, 0x80, 3), (0xEF, 0xB8, 0xB8, 3), (0xF0, 0x9F, 0x9F, 4))
#: A script belongs to a language if at least this share of its words is written in it.
SCRIPT_SHARE = 0.001
SWITCH = 12.0
PIECE = 128


def _folded(raw: np.ndarray) -> np.ndarray:
    """Letters in lower case, and blanks for everything else."""
    data = FOLD[raw]
    second = np.append(raw[1:], np.uint8(0))
    for lead in {sign[0] for sign in SIGNS}:
        at = np.flatnonzero(raw == lead)
        for _, low, high, size in (sign for sign in SIGNS if sign[0] == lead):
            these = at[(second[at] >= low) & (second[at] <= high)]
            for k in range(size):
                data[these + k] = 0x20
    return data


def _words(block: Block):
    """Word starts, ends and first words of texts; the triple bucket of each byte; a last bucket and the script of each word.

    A word's triples begin after two blanks and end with one, so they depend on
    the word alone.  Bytes between words have the bucket ``TRIPLES``.
    """
    data = _folded(block.data)
    starts, ends, first = split_words(Block(data, block.bounds, block.first), LETTERS)
    wide = data.astype(np.uint32)
    code = np.zeros(len(data), dtype=np.uint32)
    code[2:] = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    code[starts] = (0x2020 << 8) | wide[starts]
    second = starts[ends - starts > 1]
    code[second + 1] = (0x20 << 16) | (wide[second] << 8) | wide[second + 1]
    before = np.where(ends - starts > 1, wide[np.maximum(ends - 2, 0)], 0x20) if len(ends) else wide[:0]
    tail = (before << 16) | (wide[ends - 1] << 8) | 0x20
    bucket = lambda x: ((x * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)
    buckets = bucket(code)
    buckets[data == 0x20] = TRIPLES
    padded = np.concatenate([block.data, np.zeros(3, dtype=np.uint8)]).astype(np.int64)
    lead, b, c, d = (padded[starts + k] for k in range(4))
    point = np.select(
        [lead < 0x80, lead < 0xE0, lead < 0xF0],
        [lead, (lead & 0x1F) << 6 | b & 0x3F, (lead & 0x0F) << 12 | (b & 0x3F) << 6 | c & 0x3F],
        (lead & 0x07) << 18 | (b & 0x3F) << 12 | (c & 0x3F) << 6 | d & 0x3F,
    )
    script = SCRIPT_OF[np.searchsorted(SCRIPT_STARTS, point, side="right") - 1]
    return starts, ends, first, buckets, bucket(tail), script


def _count(batches):
    """Task function: how often each language's words show each triple bucket and, after those, each script."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), dtype=object)
        for block in text_blocks(batch.column(0), 1 << 20):
            starts, ends, first, buckets, tail, script = _words(block)
            own = langs[block.first : block.first + block.rows]
            for lang in set(own.tolist()):
                total = counts.setdefault(lang, np.zeros(TRIPLES + 1 + len(NAMES), dtype=np.int64))
                of_lang = own == lang
                byte = np.repeat(of_lang, np.diff(block.bounds))
                word = np.repeat(of_lang, np.diff(first))
                total[: TRIPLES + 1] += np.bincount(buckets[byte], minlength=TRIPLES + 1)
                total[: TRIPLES + 1] += np.bincount(tail[word], minlength=TRIPLES + 1)
                total[TRIPLES + 1 :] += np.bincount(script[word], minlength=len(NAMES))
    for lang, total in counts.items():
        total[TRIPLES] = 0
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at])],
            names=["lang", "feature", "n"],
        )


class Model:
    """Log-probabilities of letter triples and the scripts of each language."""

    def __init__(self, counts: pa.Table):
        lang = np.array(counts.column("lang").to_pylist(), dtype=object)
        self.langs = sorted(set(lang.tolist()))
        table = np.zeros((TRIPLES + 1 + len(NAMES), max(1, len(self.langs))))
        number = {name: k for k, name in enumerate(self.langs)}
        table[counts.column("feature").to_numpy(), [number[x] for x in lang]] = counts.column("n").to_numpy()
        triples, scripts = table[:TRIPLES], table[TRIPLES + 1 :]
        smooth = triples + 0.1
        self.scores = np.vstack([np.log(smooth / smooth.sum(axis=0)), np.zeros((1, table.shape[1]))]).astype(np.float32)
        allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
        # A script that no language uses tells nothing about the language, nor does one that is not known.
        allowed[NAMES.index("")] = True
        self.barred = np.where(allowed | ~allowed.any(axis=1, keepdims=True), 0, -1e4).astype(np.float32)

    def word_scores(self, starts, buckets, tail, script) -> np.ndarray:
        if len(starts) == 0:
            return np.zeros((0, self.scores.shape[1]), dtype=np.float32)
        return np.add.reduceat(self.scores[buckets], starts, axis=0) + self.scores[tail] + self.barred[script]


def learn(documents: DataFrame) -> Model:
    """Learn from all rows of ``text`` and ``lang`` in which both are given.

    Counting is done in the tasks; the driver gets at most one number per
    language and bucket (65,536 buckets).
    """
    known = documents.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    counts = known.mapInArrow(_count, "lang string, feature int, n long")
    return Model(counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each word on its text's best path; a change of label costs ``penalty``.

    Texts are cut into pieces.  For every piece and every label before it the
    best scores of the labels after it are worked out first; joining those
    gives each piece its true start, and all pieces are then traced at once.
    """
    n, labels = scores.shape
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    per_text = -(-np.diff(first) // PIECE)
    text = np.repeat(np.arange(len(per_text)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = first[text] + number * PIECE
    length = np.minimum(PIECE, first[text + 1] - start)
    steps = int(length.max())
    at = np.minimum(start + np.arange(steps)[:, None], n - 1)
    live = np.arange(steps)[:, None] < length
    emitted = np.where(live[:, :, None], scores[at], 0)

    def forward(value, step):
        return np.maximum(value, value.max(axis=-1, keepdims=True) - penalty) + step

    enter = np.zeros((len(text), labels), dtype=np.float64)
    several = np.flatnonzero(per_text[text] > 1)
    if len(several):
        through = np.broadcast_to(np.where(np.eye(labels, dtype=bool), 0.0, -1e12), (len(several), labels, labels))
        for t in range(steps):
            through = forward(through, emitted[t, several, None, :])
        row = np.zeros(len(text), dtype=np.int64)
        row[several] = np.arange(len(several))
        by_number = several[np.argsort(number[several], kind="stable")]
        for group in np.split(by_number, np.flatnonzero(np.diff(number[by_number])) + 1)[1:]:
            enter[group] = (enter[group - 1][:, :, None] + through[row[group - 1]]).max(axis=1)

    value = enter
    came = np.empty((steps, len(text), labels), dtype=np.int16)
    for t in range(steps):
        top = value.argmax(axis=1)[:, None]
        stays = value >= np.take_along_axis(value, top, axis=1) - penalty
        came[t] = np.where(stays, np.arange(labels), top)
        value = forward(value, emitted[t])
    pieces = np.arange(len(text))
    origin = np.broadcast_to(np.arange(labels), (len(text), labels))
    for t in range(steps - 1, -1, -1):
        origin = np.take_along_axis(came[t], origin, axis=1)
    last = value.argmax(axis=1)
    if len(several):
        for group in reversed(np.split(by_number, np.flatnonzero(np.diff(number[by_number])) + 1)[1:]):
            last[group - 1] = origin[group, last[group]]
    out = np.zeros(n, dtype=np.int64)
    for t in range(steps - 1, -1, -1):
        out[at[t, live[t]]] = last[live[t]]
        last = came[t, pieces, last].astype(np.int64)
    return out


def _spans(block: Block, starts, ends, first, label, langs: list[str]) -> pa.Array:
    """Per text the stretches of words with one label, as code point offsets."""
    chars = char_positions(block.data)
    opens = np.ones(len(label), dtype=bool)
    opens[1:] = label[1:] != label[:-1]
    opens[first[:-1][first[:-1] < len(label)]] = True
    low = np.flatnonzero(opens)
    high = np.append(low[1:], len(label))[: len(low)] - 1
    base = chars[block.bounds[np.searchsorted(first, low, side="right") - 1]]
    fields = [
        pa.array((chars[starts[low]] - base).astype(np.int32)),
        pa.array((chars[ends[high]] - base).astype(np.int32)),
        pa.array([langs[k] for k in label[low]], pa.string()),
    ]
    offsets = np.searchsorted(low, first).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "end", "lang"]))


def _identify(model: Model, penalty: float):
    def run(batches):
        langs = model.langs
        for batch in batches:
            preds, scores, spans = [], [], []
            for block in text_blocks(batch.column(1), (8 << 20) // (4 + len(langs))):
                starts, ends, first, buckets, tail, script = _words(block)
                label = best_path(model.word_scores(starts, buckets, tail, script), first, penalty)
                text = np.repeat(np.arange(block.rows), np.diff(first))
                share = np.zeros((block.rows, len(langs)))
                np.add.at(share, (text, label), ends - starts)
                latin = np.zeros(block.rows, dtype=bool)
                latin[text[block.data[starts] < 0x80]] = True
                for doc, row in enumerate(share):
                    low, high = block.bounds[doc : doc + 2]
                    if latin[doc] or any(c.isalpha() for c in block.data[low:high].tobytes().decode()):
                        preds.append(langs[int(row.argmax())])
                        scores.append(float(row.max() / max(row.sum(), 1)))
                    else:
                        preds.append("und")
                        scores.append(0.0)
                spans.append(_spans(block, starts, ends, first, label, langs))
            schema = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(preds, pa.string()), pa.array(scores, pa.float64()), pa.concat_arrays(spans) if spans else pa.array([], schema)],
                names=[*batch.schema.names, "lang_pred", "score", "spans"],
            )

    return run


def identify_languages(documents: DataFrame, model: Model, switch: float = SWITCH) -> DataFrame:
    """``doc_id`` and ``text`` with ``lang_pred``, ``score`` and ``spans`` (start, end, lang).

    ``lang_pred`` is the language of most of the text and ``score`` its share
    of all letters.  A null text and one without letters are ``und`` with
    score 0, and so is every text if the model has learned no language.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    spans = "array<struct<start:int,end:int,lang:string>>"
    if not model.langs:
        return docs.select("*", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast(spans).alias("spans"))
    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_identify(model, switch), f"{given}, lang_pred string, score double, spans {spans}")
