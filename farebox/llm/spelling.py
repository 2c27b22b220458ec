"""Words that differ by one letter, grouped under their commonest spelling.

The words lie in two tries, one of the words and one of the words read backwards, stored as
tables of edges: a node is a prefix, an edge adds the letters that follow it. A single edit is
in the second half of a word or in the second half of its reverse, so a search starts at the
node of its first half and joins its states (word, position, node, edits) with the edges, level
by level, until no state is left. States that reach a word's end with one edit are neighbours.

Edges add one letter up to ``LETTERS_DEEP``, then two, four and so on, so a run of any length
takes few levels. The last edge of a word may be shorter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import store

LETTERS = "[A-Za-zÀ-ÿ]+"
LETTERS_DEEP = 32
# Where deeper edges end: 1, 3, 7, 15 letters further and so on.
DEEP_CUTS = [LETTERS_DEEP - 1 + 2**k for k in range(1, 26)]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, run): every run of letters of every text, A-Z in lower case. A null or empty
    text has none."""
    text = F.translate(text_col, _UPPER, _UPPER.lower())
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("run"))


def spelling_groups(runs: DataFrame, run_col: str = "run", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """One row per distinct run of at least ``min_letters`` letters that occurs ``min_count``
    times or more in ``runs`` (one occurrence per row, nulls ignored).

    ``word``; ``n``, its occurrences; ``n_near``, how many other words are one inserted,
    deleted or replaced letter away; ``form``, the commonest of those if it is at least twice
    as common (the first in code-point order among equals), and ``form_n``, its occurrences;
    ``root``, the word reached by following forms, or the word itself.
    """
    word = F.col(run_col).alias("word")
    words = runs.select(word).groupBy("word").agg(F.count("*").alias("n"))
    words = store(words.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    near = one_edit_pairs(words.select("word"))
    counts = words.select(F.col("word").alias("b"), F.col("n").alias("form_n"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), F.col("b").alias("form")))
    near = near.join(counts, "b").groupBy("a").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= 2 * F.col("n")
    named = words.join(near, F.col("word") == F.col("a"), "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    )
    named = store(named, "word-forms")
    roots = _roots(named.where("form IS NOT NULL").select("word", "form")).withColumnRenamed("word", "w")
    joined = named.join(roots, F.col("word") == F.col("w"), "left")
    return joined.select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form. Each pass doubles the steps followed; a form is
    twice as common as its word, so there are few."""
    roots = forms.withColumnRenamed("form", "root")
    while True:
        following = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        moved = store(roots.join(following, F.col("root") == F.col("at"), "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """(a, b), in both orders: all pairs of ``word`` values with one inserted, deleted or
    replaced letter between them. ``word`` is unique and has two letters or more."""
    sides = words.select(F.lit(0).alias("side"), "word").union(words.select(F.lit(1), F.reverse("word")))
    length = F.length("word")
    half = F.floor(length / 2).cast("int")
    first = F.greatest(F.lit(0), F.least(half, length - 2))
    edges = store(_edges(sides.select("side", "word", _cut_before(first).alias("first"), length.alias("length"))), "trie-edges")
    states = sides.select("side", "word", _cut_before(F.when(F.col("side") == 0, half).otherwise(F.greatest(F.lit(0), F.least(length - half, length - 2)))).alias("at"), F.lit(0).alias("edits"))
    states = states.withColumn("node", _node("side", "word", F.col("at")))
    found = []
    while not found or not states.isEmpty():
        reached = store(_next_level(states, edges), "trie-states")
        found.append(reached.where("other IS NOT NULL").select("side", "word", "other"))
        states = reached.where(F.col("at") < length).drop("other")
    forward = lambda word: F.when(F.col("side") == 0, F.col(word)).otherwise(F.reverse(word))
    pairs = reduce(DataFrame.union, found).select(forward("word").alias("a"), forward("other").alias("b"))
    # Nodes are known by hashes; the distance settles what they led to.
    pairs = pairs.where(F.levenshtein("a", "b", 1) == 1)
    return pairs.union(pairs.select("b", "a")).distinct()


def _cut_before(position: Column) -> Column:
    """The last place at or before ``position`` where an edge may end."""
    deep = position - (LETTERS_DEEP - 1)
    return F.when(deep <= 1, position).otherwise(F.pow(F.lit(2), F.length(F.bin(deep)) - 1).cast("int") + (LETTERS_DEEP - 1))


def _cut_after(cut: Column) -> Column:
    return F.when(cut < LETTERS_DEEP, cut + 1).otherwise(2 * cut - (LETTERS_DEEP - 1))


def _node(side: str, word: str, letters: Column) -> Column:
    return F.xxhash64(side, F.col(word).substr(F.lit(1), letters))


def _edges(sides: DataFrame) -> DataFrame:
    """(node, initial, letters, child, ends) for the second halves of all words: the letters
    after a node with their initial, and the word that is complete at ``child``, if any."""
    at, length = F.col("at"), F.col("length")
    last = F.greatest("first", F.least(length - 1, F.lit(LETTERS_DEEP)))
    steps = sides.select("side", "word", "length", F.explode(F.sequence("first", last)).alias("at"))
    deeper = sides.where(length > LETTERS_DEEP + 1).select("side", "word", "length", "first", F.explode(F.array(*map(F.lit, DEEP_CUTS))).alias("at"))
    steps = steps.union(deeper.where((at > F.col("first")) & (at < length)).drop("first"))
    to = F.least(_cut_after(at), length)
    edges = steps.select(
        _node("side", "word", at).alias("node"),
        F.col("word").substr(at + 1, to - at).alias("letters"),
        _node("side", "word", to).alias("child"),
        F.when(to == length, F.col("word")).alias("ends"),
    )
    edges = edges.groupBy("node", "letters", "child").agg(F.max("ends").alias("ends"))
    return edges.withColumn("initial", F.substring("letters", 1, 1))


def _next_level(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states one edge further; ``other`` is the neighbour that a state has reached.

    A pair is sought from its longer word, which skips a letter, or from the smaller of two
    equally long ones, which replaces one. After that a state takes the only edge that its word
    goes on with.
    """
    word, at, letters, width = F.col("word"), F.col("at"), F.col("letters"), F.length("letters")
    own = word.substr(at + 1, width)

    def move(rows: DataFrame, far: Column = width, edits: Column = F.lit(1)) -> DataFrame:
        to = at + far
        other = F.when(F.length(word) - to + edits == 1, F.col("ends"))
        return rows.select("side", "word", F.col("child").alias("node"), to.alias("at"), edits.alias("edits"), other.alias("other"))

    letter = lambda place: word.substr(place, F.lit(1))
    unedited = states.where("edits = 0")
    skipped = unedited.where(letter(at + 1) != letter(at + 2)).withColumns({"at": at + 1, "edits": F.lit(1)})
    onward = states.unionByName(skipped).withColumn("initial", letter(at + 1)).join(edges, ["node", "initial"]).where(own == letters)
    branches = unedited.join(edges, "node")
    replaced = branches.where((letters > own) & (at + width <= F.length(word)) & ((width == 1) | (F.levenshtein(own, letters, 1) == 1)))
    # Within a longer edge the skipped letter need not be the first.
    within = branches.where((width > 1) & (at + width < F.length(word)) & (letters != own))
    within = within.where(F.levenshtein(word.substr(at + 1, width + 1), letters, 1) == 1)
    return move(onward, edits=F.col("edits")).union(move(replaced)).union(move(within.where(F.length(word) > LETTERS_DEEP), width + 1))
