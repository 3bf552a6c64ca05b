"""Lines that recur across documents with only their variable fields changed.

Lines are sorted into a tree of fixed depth, as in log parsing: first by their
number of words, then by their leading words. Numbers are variable from the
start. The lines of a leaf vote on every place after that, and a line can
belong to two kinds of template. One is its leaf's: the words that most lines of
the leaf have, if the line has nearly all of them. The other is made of the
line's own most voted words, which are the same for all lines that differ only
in variable fields; a leaf holds any number of these. Templates found in many
different texts are dropped from them.

Sentences of ordinary prose also share their openings, more of them the larger
the corpus. Log lines, bylines and menus are telegraphic: they do without
articles and personal pronouns. So words of letters vary only in lines that have
neither; other lines recur only if they are equal up to their numbers.

All of it is DataFrame operations. Texts are not compared with each other, and
only leaves that could recur are looked at word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.corpus import ROW_KEY, keyed_texts, read_table, staged

LEADING_WORDS = 3
# Different texts that must have a template; exact copies of a text count once.
MIN_TEXTS = 10
# Share of a leaf's lines that must agree on a word, and of its words that a line must match.
AGREEMENT, FIT = 0.5, 0.8
# Share of a line's words that stay at least, and their number: prose that only begins alike is no template.
STAYING, FEWEST_STAYING = 0.6, LEADING_WORDS + 1
# Articles and personal pronouns, which mark a line as a sentence; without those that are a preposition in another of these languages.
SENTENCE_WORDS = {
    "English": "a an the i you he she it we they me him her us them my your his its our their i'm i've i'll it's he's she's you're we're they're",
    "German": "der die das den dem des ein eine einen einem einer eines ich du er sie es wir ihr mich dich ihn uns euch ihm ihnen",
    "French": "le la les un une des je tu il elle nous vous ils elles me te se lui leur",
    "Spanish": "el los las una unos unas yo tú él ella nosotros ellos ellas nos se",
    "Italian": "lo gli uno io lui lei noi voi loro",
    "Portuguese": "os um uma eu ele ela eles elas nós",
    "Dutch": "het een ik jij hij zij wij jullie hem haar ons hen",
    "Polish": "ja ty ona ono wy oni one się",
    "Russian": "я ты он она оно мы вы они меня тебя его её нас вас их",
}


def _words(line: Column) -> Column:
    """Words with their numbers left open; a line of numbers alone is no template and stays as it is."""
    return F.split(F.trim(F.when(line.rlike(r"\p{L}"), F.regexp_replace(line, "[0-9]+", "#")).otherwise(line)), r"\s+")


def is_sentence(words: Column) -> Column:
    marks = sorted({mark for marks in SENTENCE_WORDS.values() for mark in marks.split()})
    return F.exists(words, lambda word: F.lower(word).isin(marks))


def parsed_lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank: its ``line`` hash, its ``words``, its ``leaf`` in the tree and its ``shape``."""
    lines = keyed_texts(docs).select(*ROW_KEY, F.explode(F.split("text", "\n")).alias("raw")).where(F.col("raw").rlike(r"\S"))
    words = lines.select(*ROW_KEY, F.xxhash64("raw").alias("line"), _words(F.col("raw")).alias("words"))
    leaf = F.xxhash64(F.size("words"), F.slice("words", 1, LEADING_WORDS))
    return words.select(*ROW_KEY, "line", "words", leaf.alias("leaf"), F.xxhash64("words").alias("shape"))


def generalised_shapes(docs: DataFrame, places: DataFrame, min_texts: int) -> DataFrame:
    """The templates (``shape``, ``template``) of the shapes in leaves that hold several; a shape has one or two."""
    leaves = places.groupBy("leaf").agg(F.min("shape").alias("low"), F.max("shape").alias("high"), F.countDistinct("text_key").alias("texts"))
    varied = staged(leaves.where((F.col("low") != F.col("high")) & (F.col("texts") >= min_texts)).select("leaf"), "varied-leaves")
    shapes = parsed_lines(docs).where(~is_sentence(F.col("words"))).join(varied, "leaf").groupBy("leaf", "shape", "words").agg(F.count("*").alias("lines"))
    placed = staged(shapes.select("leaf", "shape", "lines", F.size("words").alias("length"), F.posexplode("words").alias("place", "word")), "leaf-words")
    votes = placed.groupBy("leaf", "place", "word").agg(F.sum("lines").alias("votes"))
    voters = placed.where("place = 0").groupBy("leaf").agg(F.sum("lines").alias("voters"))
    fixed = votes.join(voters, "leaf").where(F.col("votes") > AGREEMENT * F.col("voters")).select("leaf", "place", "word")
    fit = placed.join(fixed, ["leaf", "place", "word"]).groupBy("leaf", "shape", "length").agg(F.count("*").alias("same"))
    common = fit.where(F.col("same") >= FIT * F.col("length")).select("shape", F.col("leaf").alias("template"))
    voted = placed.join(votes, ["leaf", "place", "word"]).groupBy("leaf", "shape", "length").agg(F.collect_list(F.struct("votes", "place", "word")).alias("voted"))
    staying = F.greatest(F.lit(FEWEST_STAYING), F.ceil(STAYING * F.col("length"))).cast("int")
    least = voted.withColumn("least", F.element_at(F.sort_array("voted.votes", asc=False), F.least(staying, F.size("voted"))))
    words = F.array_sort(F.transform(F.filter("voted", lambda w: w["votes"] >= F.col("least")), lambda w: F.struct(w["place"], w["word"])))
    return common.unionByName(least.select("shape", F.xxhash64("leaf", words).alias("template")))


def recurring_lines(docs: DataFrame, min_texts: int = MIN_TEXTS, keep_first: bool = False) -> DataFrame:
    """Per document row with any, the hashes of its lines whose template recurs (``doc_id``, ``text_key``, ``lines``)."""
    places = staged(parsed_lines(docs).select(*ROW_KEY, "line", "leaf", "shape").distinct(), "parsed-lines")
    general = staged(generalised_shapes(docs, places, min_texts), "templates")
    sorted_ = places.select("text_key", "shape").join(general, "shape", "left").select("text_key", "shape", F.coalesce("template", "shape").alias("template"))
    recurring = sorted_.groupBy("template").agg(F.countDistinct("text_key").alias("texts")).where(F.col("texts") >= min_texts)
    options = general.unionByName(places.select("shape", F.col("shape").alias("template")).distinct().join(general, "shape", "left_anti"))
    # Of two recurring templates the one in more texts counts.
    chosen = staged(options.join(recurring, "template").groupBy("shape").agg(F.max(F.struct("texts", "template"))["template"].alias("template")), "recurring-shapes")
    found = places.join(chosen, "shape").select(*ROW_KEY, "line", "template")
    if keep_first:
        first = found.groupBy("template").agg(F.min(F.struct(*ROW_KEY)).alias("first"))
        found = found.join(first, "template").where(~F.struct(*ROW_KEY).eqNullSafe(F.col("first")))
    return found.groupBy(*ROW_KEY).agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(docs: DataFrame, min_texts: int = MIN_TEXTS, keep_first: bool = False) -> DataFrame:
    """``docs`` with the recurring lines taken out of ``text``, and ``n_lines`` and ``n_dropped`` added.

    No document is removed: one that consists of recurring lines keeps an empty
    text. With ``keep_first`` the document with the smallest id keeps its lines
    of a template, so that no content leaves the corpus altogether. Blank lines
    stay; a null text stays null and has no lines.
    """
    found = recurring_lines(docs, min_texts, keep_first).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("lines").alias("_lines"))
    key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    joined = docs.join(found, docs["doc_id"].cast("long").eqNullSafe(found["_id"]) & (key == found["_key"]), "left")
    lines = F.split("text", "\n")
    kept = F.when(F.col("_lines").isNull(), lines).otherwise(F.filter(lines, lambda line: ~F.array_contains(F.col("_lines"), F.xxhash64(line))))
    cut = joined.withColumn("_kept", kept).withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)).cast("long"))
    dropped = F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines") - F.size("_kept")).cast("long")
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n"))
    return cut.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines")).cast("long")).withColumn("n_dropped", dropped).withColumn("text", text).select(*docs.columns, "n_lines", "n_dropped")


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its recurring lines, and how many it had."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_dropped", "text")
