"""Finding credentials in text, and telling live ones from widely copied examples.

Four kinds of candidates are looked for. The first three are always reported:

* ``assign``: a value of 8 characters or more given to a name such as ``password``;
* ``access``: an access key id of 16 characters or more;
* ``hex``: 32 or more lower-case hexadecimal digits;
* ``opaque``: 24 or more characters in which digits, capitals and small letters mix.

A string of the last kind may be anything, so its spread through the corpus
decides. Candidates are hashed and counted by the distinct repositories and
owners that hold them. What many owners have is a copied example, and so is what
several owners have in many repositories. What one owner alone has, in however many
repositories, or a few owners in a few, looks live and is reported too.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from spendcast.llm.storage import kept, measured


class Kind(NamedTuple):
    name: str
    pattern: str
    secret: int  # the group that holds the secret
    least: int  # its least length in characters
    hint: str  # a cheap pattern that every text with a match has


ASSIGN = Kind(
    "assign",
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    2, 8, "(?i)passw|secret|token|api_?key",
)
ACCESS = Kind("access", r"(AKIA[A-Z0-9]+)", 1, 16, "AKIA")
HEX = Kind("hex", r"([0-9a-f]{32,})", 1, 32, "[0-9a-f]{32}")
OPAQUE = Kind(
    "opaque",
    r"(?<![A-Za-z0-9+/_-])((?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,})",
    1, 24, "[A-Za-z0-9+/_-]{24}",
)
ALWAYS = (ASSIGN, ACCESS, HEX)
KINDS = (*ALWAYS, OPAQUE)

#: From this many owners on, a candidate counts as a copied example.
EXAMPLE_OWNERS = 5
#: From this many repositories on, it does if they belong to more than one owner.
EXAMPLE_REPOSITORIES = 20
#: What takes the place of a secret in a redacted text.
MASK = "[secret removed]"


def _matches(text: Column, kind: Kind) -> Column:
    """The matches of ``kind`` in order: the length of the text before each since the last, its own length, the secret."""
    found = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.secret)).alias("secret"),
    )
    sizes = F.transform(found, lambda x: F.struct(
        F.length(x["before"]).alias("gap"), F.length(x["whole"]).alias("length"), x["secret"].alias("secret")
    ))
    return F.when(text.rlike(kind.hint), F.filter(sizes, lambda x: x["secret"].isNotNull()))


def find_secrets(documents: DataFrame, repository: Column, owner: Column) -> tuple[DataFrame, DataFrame]:
    """The scanned documents (``row``, ``doc_id``, ``text_hash``) and their candidates, one row each:
    ``row``, ``kind``, ``start`` and ``end`` in code points (end exclusive), ``secret``,
    ``repositories`` and ``owners`` that have it, and ``reported``.

    ``row`` tells repeated rows apart. A null text is an empty one; a null
    repository or owner counts as one of its own; other columns are ignored; an
    empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    scanned = kept(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"),
        repository.cast("string").alias("repository"), owner.cast("string").alias("owner"),
        F.filter(
            F.array(*(F.struct(F.lit(kind.name).alias("kind"), F.lit(kind.least).alias("least"), _matches(text, kind).alias("matches")) for kind in KINDS)),
            lambda x: F.size(x["matches"]) > 0,
        ).alias("found"),
    ))
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    candidates = (
        scanned.select("row", "repository", "owner", F.explode("found").alias("found"))
        .select("row", "repository", "owner", "found.kind", "found.least", F.posexplode("found.matches").alias("place", "match"))
        .withColumn("end", F.sum(F.col("match.gap") + F.col("match.length")).over(so_far))
        .where(F.length("match.secret") >= F.col("least"))
        .select(
            "row", "repository", "owner", "kind", (F.col("end") - F.col("match.length")).alias("start"), "end",
            F.col("match.secret").alias("secret"), F.sha2("match.secret", 256).alias("secret_hash"),
        )
    )
    spread = _distinct(candidates, "repository", "repositories").join(_distinct(candidates, "owner", "owners"), "secret_hash")
    copied = (F.col("owners") >= EXAMPLE_OWNERS) | (F.col("owners") > 1) & (F.col("repositories") >= EXAMPLE_REPOSITORIES)
    reported = F.col("kind").isin([kind.name for kind in ALWAYS]) | ~copied
    return scanned.select("row", "doc_id", "text_hash"), candidates.join(spread, "secret_hash").select(
        "row", "kind", "start", "end", "secret", "repositories", "owners", reported.alias("reported")
    )


def _distinct(candidates: DataFrame, by: str, name: str) -> DataFrame:
    """In how many different ``by`` each secret occurs; a secret that is everywhere is counted in many tasks."""
    return candidates.select("secret_hash", by).distinct().groupBy("secret_hash").agg(F.count("*").alias(name))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def summarise(scanned: DataFrame, candidates: DataFrame) -> DataFrame:
    """One row per document: the matches of each kind that is always reported, the
    SHA-256 of their ``kind:start:end`` list, and ``spans``, that list with the
    live-looking opaque strings. Lists are ordered by start, then by kind as listed above."""
    order = F.create_map(*(F.lit(x) for k, kind in enumerate(KINDS) for x in (kind.name, k)))
    spans = (
        candidates.where("reported").groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", order[F.col("kind")].alias("place"), "end", "kind"))).alias("all"))
    )
    every = F.coalesce("all", F.array().cast("array<struct<start:bigint,place:int,end:bigint,kind:string>>"))
    always = F.filter("all", lambda x: x["place"] < len(ALWAYS))
    count = lambda kind: F.size(F.filter("all", lambda x: x["kind"] == kind.name)).cast("long")
    return scanned.join(spans, "row", "left").withColumn("all", every).select(
        "doc_id", *(count(kind).alias(f"n_{kind.name}") for kind in ALWAYS),
        F.sha2(_joined(always), 256).alias("base_sha256"), _joined(F.col("all")).alias("spans"),
    )


def redact(documents: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """``documents`` with every reported secret in ``text`` replaced by ``MASK``.

    All rows and columns stay; a null text stays null. Only documents with a hint of a
    candidate are joined with what was found, so the others' texts aren't shuffled.
    """
    scanned, candidates = find_secrets(documents, repository, owner)
    spans = measured(
        candidates.where("reported").join(scanned, "row")
        .groupBy(F.col("doc_id").alias("found_in"), F.col("text_hash").alias("found_hash"))
        .agg(F.sort_array(F.collect_set(F.struct((F.col("end") - F.length("secret")).alias("start"), "end"))).alias("found_spans"))
    )
    text = F.col("text").cast("string")
    hinted = F.coalesce(F.greatest(*(text.rlike(kind.hint) for kind in KINDS)), F.lit(False))
    cut = lambda start, end: F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    def add(done: Column, span: Column) -> Column:
        piece = F.array(cut(done["at"], span["start"]), F.lit(MASK))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], F.concat(done["pieces"], piece)).otherwise(done["pieces"]).alias("pieces"),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("pieces"))
    joined = F.aggregate("found_spans", start, add, lambda done: F.concat(F.array_join(done["pieces"], ""), cut(done["at"], F.length(text).cast("long"))))
    masked = documents.where(hinted).join(
        spans, F.col("doc_id").cast("long").eqNullSafe(F.col("found_in")) & (F.xxhash64(F.encode(text, "UTF-8")) == F.col("found_hash")), "left"
    )
    redacted = F.when(F.col("found_spans").isNull(), text).otherwise(joined)
    return documents.where(~hinted).union(masked.select(*(redacted.alias("text") if c == "text" else F.col(c) for c in documents.columns)))
