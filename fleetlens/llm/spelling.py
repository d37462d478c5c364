"""Grouping of spelling variants: words that one inserted, deleted or replaced letter parts.

The vocabulary is an automaton that accepts its words, made minimal by sharing all states from
which the same endings follow.  Composing it with a transducer that makes exactly one edit, and
with the automaton again, accepts exactly the pairs of near words; they are enumerated without
trying any pair that shares no path.

The automaton is never built whole.  Of two near words, either the first or the last half is
equal, so each word is filed under both halves, and each file is a partition of the automaton
with a state of its own to start from.  A partition that is still too large is parted again in
the same way, which ends with words that differ in one or two known places.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.texts import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
FILE = ["size", "left", "right", "head", "tail"]
HELD_WORDS = 200_000


def count_words(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): maximal runs of Latin letters with A-Z in lower case that have ``min_letters``
    or more and occur ``min_count`` times or more in all texts.  Null texts have no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                               names=["word", "n"])
            seen.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                seen.update(LETTERS.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(seen) > HELD_WORDS:
                    yield rows()
        yield rows()

    words = docs.filter("text is not null").select("text").mapInArrow(count, "word string, n long")
    return words.filter(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).filter(
        F.col("n") >= min_count)


class Acceptor:
    """The minimal acyclic automaton of sorted, distinct words.  State 0 accepts the empty ending
    only; ``arcs[state]`` maps letters to states, and ``final`` has the states where words end."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = [{}]
        self.final = {0}
        known = {(True, ()): 0}
        spine: list[tuple[bool, list]] = [(False, [])]  # ends a word, and arcs to finished states
        last = ""

        def finish(depth: int) -> int:
            """Turn the unfinished states below ``depth`` into shared ones."""
            state = -1
            while len(spine) > depth:
                ends, arcs = spine.pop()
                key = (ends, tuple(arcs))
                state = known.setdefault(key, len(self.arcs))
                if state == len(self.arcs):
                    self.arcs.append(dict(arcs))
                    if ends:
                        self.final.add(state)
                if spine and len(spine) >= depth:
                    spine[-1][1].append((last[len(spine) - 1], state))
            return state

        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            if len(spine) > shared + 1:
                finish(shared + 1)
            spine.extend((False, []) for _ in word[shared:])
            spine[-1] = (True, spine[-1][1])
            last = word
        self.start = finish(0)


def shared_endings(automaton: Acceptor, a: int, b: int, barred: str | None = None) -> Iterator[str]:
    """Endings accepted from both states; the first letter may not be ``barred``."""
    todo = [(a, b, "")]
    while todo:
        a, b, ending = todo.pop()
        if a in automaton.final and b in automaton.final:
            yield ending
        for letter, to in automaton.arcs[a].items():
            other = automaton.arcs[b].get(letter)
            if other is not None and (ending or letter != barred):
                todo.append((to, other, ending + letter))


def near_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """All pairs of words with one edit between them, each once: of equal length in alphabetical
    order, else the shorter first."""
    automaton = Acceptor(sorted(set(words)))
    todo = [(automaton.start, "")]  # both copies of the automaton read the same until the edit
    while todo:
        state, begin = todo.pop()
        arcs = automaton.arcs[state]
        for letter, to in arcs.items():
            todo.append((to, begin + letter))
            for other, beside in arcs.items():
                if letter < other:
                    for ending in shared_endings(automaton, to, beside):
                        yield begin + letter + ending, begin + other + ending
            # An insertion counts where the words first differ: not before the letter itself.
            for ending in shared_endings(automaton, state, to, barred=letter):
                yield begin + ending, begin + letter + ending


def file_words(words: DataFrame) -> DataFrame:
    """File each word for near words of its own length or more, and for those one letter shorter.
    Every pair meets under the length of its shorter word."""
    size = F.explode(F.array(F.length("word"), F.length("word") - 1))
    blank = F.lit("")
    return halves(words.select("word", "n", size.alias("size"), F.lit(0).alias("left"), F.lit(0).alias("right"),
                               blank.alias("head"), blank.alias("tail"), F.lit(0).alias("from"), F.lit(0).alias("to")))


def halves(filed: DataFrame) -> DataFrame:
    """Part files once more.  ``left`` and ``right`` letters are known to be equal in all words of a
    file (``head`` and ``tail``).  Of what lies between, near words share the first half; or they
    differ there, in the letters [from, to), and share the rest."""
    between = F.col("size") - F.col("left") - F.col("right")
    half = F.floor(between / 2).cast("int")
    first = F.struct((F.col("left") + half).alias("left"), "right", "from", "to")
    second = F.struct("left", (F.col("right") + between - half).alias("right"), F.col("left").alias("from"),
                      (F.col("left") + half).alias("to"))
    parted = filed.select("word", "n", "size", F.explode(F.when(half > 0, F.array(first, second)).otherwise(
        F.array(first))).alias("part")).select("word", "n", "size", "part.*")
    return parted.withColumns({"head": F.left("word", F.col("left")), "tail": F.right("word", F.col("right"))})


def find_near(filed: DataFrame) -> DataFrame:
    """(word, near, near_n) for both directions of each pair of near words."""
    dealt = filed.repartition(*FILE).sortWithinPartitions(*FILE).select(*FILE, "from", "to", "word", "n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple] = []
        for (size, left, right, head, tail), file in groupby(rows, key=lambda row: row[:5]):
            file = list(file)
            if len(file) == 1:
                continue
            begin, end = file[0][5:7]
            counts = {row[7]: row[8] for row in file}
            for a, b in near_pairs([word[left:len(word) - right] for word in counts]):
                a, b = head + a + tail, head + b + tail
                if len(a) == size and (begin == end or a[begin:end] != b[begin:end]):
                    found += [(a, b, counts[b]), (b, a, counts[a])]
            if len(found) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["word", "near", "near_n"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["word", "near", "near_n"])

    return dealt.mapInArrow(run, "word string, near string, near_n long")


def near_words(words: DataFrame, file_limit: int = 50_000) -> DataFrame:
    """(word, near, near_n): every ordered pair of ``words`` (word, n; distinct) that one edit parts.
    Files of more than ``file_limit`` words are parted again."""
    filed, found = stored(file_words(words), "spelling-files"), None
    while True:
        sizes = filed.groupBy(FILE).agg(F.count("*").alias("held"))
        large = stored(sizes.filter((F.col("held") > file_limit) & (F.col("size") - F.col("left") - F.col("right") > 1)),
                       "spelling-large-files")
        if large.isEmpty():
            part = find_near(filed)
            return part if found is None else found.union(part)
        part = find_near(filed.join(large, FILE, "left_anti"))
        found = part if found is None else found.union(part)
        filed = stored(halves(filed.join(large, FILE, "left_semi")), "spelling-files")


def group_spellings(words: DataFrame, dominance: float = 2.0, file_limit: int = 50_000) -> DataFrame:
    """For each of ``words`` (word, n; other columns are ignored) the more common word that it
    most likely misspells.

    ``form`` is the near word of largest n (the smallest of several) if that n is at least
    ``dominance`` times the word's own, else null; ``root`` is the last word reached by going from
    form to form.  ``n_near`` counts near words.  Null or repeated words count once, with their
    largest n; a null word is left out.
    """
    words = stored(words.filter("word is not null").groupBy("word").agg(F.max("n").cast("long").alias("n")), "spelling-words")
    best = near_words(words, file_limit).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    common = -F.col("best.order") >= F.col("n") * dominance
    linked = stored(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.order")).alias("form_n")), "spelling-forms")

    # Each form is more common than its word, so there are no circles, and doubling the step
    # reaches every root in few rounds.
    step = linked.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        step = stored(step, "spelling-roots")
        ahead = step.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if step.join(ahead, "root", "left_semi").isEmpty():
            break
        step = step.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return linked.join(step, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
