"""Language identification by unigram pieces, summed over all segmentations.

Each language has one probability per piece of a fixed public vocabulary.  The
probability of a word is the sum over every way to cut it into pieces, found by
a forward pass; pieces never cross a word border, so a text's probability is
the product over its words, and each different word is worked out once.

The probabilities are fitted by expectation-maximisation on word counts from a
bounded sample of labelled documents.
"""

from __future__ import annotations

import os
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.texts import map_texts, numbered, restored, text_column

UNDETERMINED = "und"
FITTED_LETTERS = 32  # longer runs are counted in stretches when fitting; scores sum over the whole run
CACHED_LETTERS = 4_000_000
LETTERS_AT_ONCE = 32_000  # in one lattice
RESCALE_FROM, RESCALE_EVERY = 24, 8  # letters, so that long runs stay above the smallest double
LETTERS = regex.compile(r"\p{L}+")
START = "▁"
STRANGE = 1e-7  # probability of a letter on its own, whatever the language


@lru_cache(maxsize=2)
def letter_pieces(path: str) -> list[str]:
    """Lower-case letter pieces of a SentencePiece vocabulary; a leading ▁ marks a word's start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.removeprefix(START).isalpha())


def split_words(text: str) -> list[str]:
    """Lower-cased runs of letters."""
    return LETTERS.findall(text.lower())


def stretches(words: list[str]) -> list[str]:
    """``words`` with long ones cut, for fitting."""
    return [w[i : i + FITTED_LETTERS] for w in words for i in range(0, len(w), FITTED_LETTERS)]


def lots(words: list[str]) -> list[tuple[int, int]]:
    """Bounds of consecutive words that have about LETTERS_AT_ONCE letters together."""
    lot = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) // LETTERS_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(lot)) + 1).tolist(), len(words)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]


class Lattice:
    """Every piece that occurs in some words, ordered so that a forward pass handles all words at once."""

    def __init__(self, matcher, words: list[str]):
        text = START + START.join(words) + START
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.first = np.cumsum(sizes) - sizes
        self.last = self.first + sizes  # the state after a word's final letter; shared with no other word
        self.first, self.last = self.first + np.arange(len(words)), self.last + np.arange(len(words))
        found = np.fromiter((x for end, (size, piece) in matcher.iter(text) for x in (end, size, piece)), np.int64).reshape(-1, 3)
        ends = np.arange(int(sizes.sum()))
        word = np.repeat(np.arange(len(words)), sizes)
        offset = ends - (np.cumsum(sizes) - sizes)[word]
        # Single letters, and the bare word start, can always stand alone.
        found = np.concatenate([found, np.stack([ends, np.ones_like(ends), np.full_like(ends, -1)], 1)])
        found = found[found[:, 0] < len(ends)]
        order = np.lexsort((found[:, 0], offset[found[:, 0]]))
        end, size, self.piece = found[order].T
        self.end = end + word[end] + 1
        self.start = self.end - size
        step = offset[end]
        self.steps = np.flatnonzero(np.r_[True, step[1:] != step[:-1], True]) if len(step) else np.zeros(1, int)
        self.states = int(sizes.sum()) + len(words)
        self.reach = int(size.max(initial=1))

    def forward(self, p: np.ndarray, scale: np.ndarray | None = None) -> np.ndarray:
        """Probability of reaching each state; ``p`` has a row per piece (the last one for strange letters).

        With ``scale`` (a row per word), the states that the next pieces start from
        are brought back near 1 every few letters, and the logarithm of what was
        taken out is added to it.
        """
        alpha = np.zeros((self.states, p.shape[1]))
        alpha[self.first] = 1
        for done, (a, b) in enumerate(zip(self.steps[:-1], self.steps[1:]), 1):
            end = self.end[a:b]
            heads = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
            alpha[end[heads]] = np.add.reduceat(alpha[self.start[a:b]] * p[self.piece[a:b]], heads, axis=0)
            if scale is not None and done >= RESCALE_FROM and done % RESCALE_EVERY == 0:
                longer = np.flatnonzero(self.last - self.first > done)
                recent = self.first[longer, None] + np.arange(max(0, done + 1 - self.reach), done + 1)
                most = alpha[recent].max(1)
                alpha[recent] /= most[:, None]
                scale[longer] += np.log(most)
        return alpha

    def scores(self, p: np.ndarray) -> np.ndarray:
        """Log-probability of each word, however long."""
        scale = np.zeros((len(self.last), p.shape[1]))
        return np.log(self.forward(p, scale)[self.last]) + scale

    def backward(self, p: np.ndarray) -> np.ndarray:
        """Probability of completing the word from each state."""
        beta = np.zeros((self.states, p.shape[1]))
        beta[self.last] = 1
        for a, b in zip(self.steps[-2::-1], self.steps[:0:-1]):
            np.add.at(beta, self.start[a:b], beta[self.end[a:b]] * p[self.piece[a:b]])
        return beta


def piece_matcher(pieces: list[str]):
    matcher = ahocorasick.Automaton()
    for i, piece in enumerate(pieces):
        matcher.add_word(piece, (len(piece), i))
    matcher.make_automaton()
    return matcher


def long_run_score(matcher, run: str, p: np.ndarray, reach: int) -> np.ndarray:
    """Log-probability of one very long run, holding only the states that its next piece can start from."""
    states, scale = np.zeros((reach, p.shape[1])), np.zeros(p.shape[1])
    states[0] = 1
    found = matcher.iter(START + run)
    match = next(found, None)
    for end in range(len(run) + 1):
        total = states[end % reach] * p[-1]
        while match is not None and match[0] == end:
            size, piece = match[1]
            total = total + states[(end + 1 - size) % reach] * p[piece]
            match = next(found, None)
        states[(end + 1) % reach] = total
        if end % RESCALE_EVERY == 0:
            most = states.max(0)
            states /= most
            scale += np.log(most)
    return np.log(states[(len(run) + 1) % reach]) + scale


class WordCounts:
    """Counts of words (rows) per language (columns); a slice of rows is an array."""

    def __init__(self, word: np.ndarray, language: np.ndarray, n: np.ndarray, languages: int):
        order = np.argsort(word, kind="stable")
        self.word, self.language, self.n = word[order], language[order], n[order]
        self.shape = (int(word.max(initial=-1)) + 1, languages)

    def __getitem__(self, rows: slice) -> np.ndarray:
        a, b = np.searchsorted(self.word, [rows.start, rows.stop])
        table = np.zeros((min(rows.stop, self.shape[0]) - rows.start, self.shape[1]))
        table[self.word[a:b] - rows.start, self.language[a:b]] = self.n[a:b]
        return table


def fit_pieces(pieces: list[str], words: list[str], counts: np.ndarray | WordCounts, rounds: int = 4) -> np.ndarray:
    """Piece probabilities per language from word counts (a row per word, a column per language).

    The last row belongs to letters outside the vocabulary.
    """
    p = np.full((len(pieces) + 1, counts.shape[1]), 1 / (len(pieces) + 1))
    p[-1] = STRANGE
    matcher = piece_matcher(pieces)
    for _ in range(rounds):
        uses = np.zeros_like(p)
        for a, b in lots(words):
            lattice = Lattice(matcher, words[a:b])
            alpha, beta = lattice.forward(p), lattice.backward(p)
            word = np.searchsorted(lattice.first, lattice.start, side="right") - 1
            share = (counts[a:b] / alpha[lattice.last])[word]
            np.add.at(uses, lattice.piece, alpha[lattice.start] * p[lattice.piece] * beta[lattice.end] * share)
        p[:-1] = (uses[:-1] + 0.01) / (uses[:-1] + 0.01).sum(0)
    return p


class LanguageModel:
    """Fitted piece probabilities; picklable, so that Spark ships it to the tasks."""

    def __init__(self, languages: list[str], pieces: list[str], p: np.ndarray):
        self.languages, self.pieces, self.p = languages, pieces, p
        self._ready = False

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "pieces": self.pieces, "p": self.p, "_ready": False}

    def _prepare(self) -> None:
        self.matcher = piece_matcher(self.pieces)
        self.reach = max(map(len, self.pieces), default=1)
        self.rows: dict[str, int] = {}
        self.letters = 0
        self.known = np.zeros((0, len(self.languages)))
        self._ready = True

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word (rows) in each language, each different word computed once."""
        if not self._ready:
            self._prepare()
        fresh = sorted(set(words) - self.rows.keys())
        if self.rows and self.letters + sum(map(len, fresh)) > CACHED_LETTERS:
            self.rows, self.known, self.letters = {}, self.known[:0], 0
            fresh = sorted(set(words))
        self.letters += sum(map(len, fresh))
        made = [self.known]
        for a, b in lots(fresh):
            some = fresh[a:b]
            usual = [w for w in some if len(w) <= LETTERS_AT_ONCE]
            scores = np.zeros((len(some), len(self.languages)))
            if usual:
                scores[[len(w) <= LETTERS_AT_ONCE for w in some]] = Lattice(self.matcher, usual).scores(self.p)
            for i, word in enumerate(some):
                if len(word) > LETTERS_AT_ONCE:
                    scores[i] = long_run_score(self.matcher, word, self.p, self.reach)
            made.append(scores)
        self.known = np.concatenate(made)
        self.rows.update(zip(fresh, range(len(self.rows), len(self.rows) + len(fresh))))
        return self.known[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        split = [split_words(t) for t in texts]
        scores = self.word_scores([w for words in split for w in words])
        ends = np.cumsum([len(w) for w in split])
        languages, sure = [], []
        for words, end in zip(split, ends):
            if not words or not self.languages:
                languages.append(UNDETERMINED)
                sure.append(0.0)
                continue
            total = scores[end - len(words) : end].sum(0)
            best = int(total.argmax())
            languages.append(self.languages[best])
            sure.append(float(1 / np.exp(total - total[best]).sum()))
        return languages, sure


def train_language_model(docs: DataFrame, vocabulary: str, sample_docs: int = 500, max_words: int = 100_000) -> LanguageModel:
    """Fit piece probabilities for every ``lang`` value of ``docs`` (``text, lang``; other columns are not read).

    Reads about ``sample_docs`` documents of each language, chosen by a hash of
    the text, and the ``max_words`` most frequent words of each language's sample.
    ``vocabulary`` is the path of a SentencePiece file on the driver.
    """
    labelled = docs.select("lang", "text").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    pieces = letter_pieces(vocabulary)
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], pieces, np.ones((len(pieces) + 1, 0)))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, sample_docs / sizes[lang]))))
    chosen = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    words = map_texts(chosen, ["lang"], "words array<string>", lambda texts: {"words": [stretches(split_words(t)) for t in texts]})
    counts = words.select("lang", F.explode("words").alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    table = counts.withColumn("place", place).filter(F.col("place") <= max_words).toPandas()
    known, word = np.unique(table.word.to_numpy(dtype=object), return_inverse=True)
    fitted = WordCounts(word, np.searchsorted(languages, table.lang.to_numpy(dtype=str)), table.n.to_numpy(dtype=float), len(languages))
    return LanguageModel(languages, pieces, fit_pieces(pieces, known.tolist(), fitted))


def identify_languages(docs: DataFrame, keep: list[str], model: LanguageModel, text: str = "text") -> DataFrame:
    """``keep`` columns with ``lang_pred`` and ``score``, the language's share of the text's probability.

    A text without letters, or null, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make(texts: list[str]) -> dict[str, list]:
        languages, sure = shared.value.predict(texts)
        return {"lang_pred": languages, "score": sure}

    return map_texts(docs, keep, "lang_pred string, score double", make, text)


def tokenizer_path(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def drop_unidentified(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The documents whose language can be told, all columns unchanged.

    The model is fitted on the labelled rows of ``docs``; without any, nothing
    can be told apart and every document stays.
    """
    model = train_language_model(docs, vocabulary)
    if not model.languages:
        return docs
    rows = numbered(docs)
    found = identify_languages(rows, rows.columns, model, text_column(docs))
    return restored(found.filter(F.col("lang_pred") != UNDETERMINED), docs)
