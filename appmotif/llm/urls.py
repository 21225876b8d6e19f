"""URL filter: allow and block rules on hosts and paths.

Every URL is expanded into the expressions a rule could have: a suffix of its host with a prefix of its
path, in the shapes (labels of the host, characters of the path) that occur among the rules, and the
words of its host.  Expressions and rules meet on the first four bytes of their SHA-256 digest, then the
full digests are compared, and of the rules that fit the longest decides.  Everything is a DataFrame
expression over the URL, so no page text is read, and a URL leaves its task as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict, host and path of each rule.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Words that mark hosts of gambling, pills and adult content, for URLs that no rule judges.
BLOCKED_WORDS = ["bet", "bets", "betting", "casino", "escort", "escorts", "jackpot", "pills", "poker", "porn",
                 "porno", "sex", "slots", "viagra", "xxx"]

#: What `page_urls` returns but for verdicts of URLs without a rule.
URL_RULES_SQL = """
WITH urls AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '^(?s:.*?)://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '^(?s:.*?)://[^/?#]*([^?#]*)', 1) AS path
  FROM pages),
rules(verdict, host, path) AS (VALUES
  ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
  ('allow', 'com', '/fr/'), ('block', 'com', '/de/'))
SELECT u.page_id, u.host, u.path,
       arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       arg_max(r.verdict, length(r.host || r.path)) AS verdict
FROM urls u LEFT JOIN rules r
  ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)
GROUP BY ALL
"""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _digest(host: Column, path: Column) -> Column:
    """The space keeps host and path apart: neither a lower-cased rule host nor a word holds one."""
    return F.sha2(F.concat(host, F.lit(" "), path), 256)


def filter_urls(pages: DataFrame, rules: DataFrame, blocked_words: list[str] = BLOCKED_WORDS,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    `rules` has host, path and verdict (allow or block), at any size.  A rule fits its host and all
    subdomains, if the URL's path starts with the rule's path.  Of rules of equal length the one with the
    longer host wins, and block wins over allow for the same rule.  Returns the id, host, path, rule (host
    and path in one, or null) and verdict: the rule's; without one, block if a word of the host is among
    `blocked_words` or if there is no host, else allow.

    Null URLs and those without `://` have an empty host and path.  Rows that repeat an id and URL give one
    row.  Rules with a null are ignored.  Other columns play no part.
    """
    known = rules.select("host", "path", "verdict").dropna().distinct()
    # As many shapes as rules differ in length, whatever their number.
    shapes = known.select(_labels(F.col("host")).alias("labels"), F.length("path").alias("size")).distinct().collect()
    urls = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
            .select("id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))

    host, path = F.col("host"), F.col("path")
    expressions = [F.when((_labels(host) >= s.labels) & (F.length(path) >= s.size),
                          _digest(F.substring_index(host, ".", -s.labels), F.left(path, F.lit(s.size))))
                   for s in shapes]
    words = F.transform(F.array_distinct(F.split(host, "[^a-z]+")), lambda w: _digest(F.lit("*"), w))
    # One null stays for a URL without any expression, so that it keeps a row.
    digests = F.concat(F.array(F.lit(None).cast("string"), *expressions), words)
    expanded = urls.withColumn("digest", F.explode(F.array_distinct(digests)))

    word_rules = pages.sparkSession.createDataFrame([(w,) for w in blocked_words], "word string")
    table = (known.select(_digest(F.col("host"), F.col("path")).alias("full"),
                          F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                                   "verdict", F.concat("host", "path").alias("rule")).alias("found"))
             .withColumn("word", F.lit(False))
             .unionByName(word_rules.select(_digest(F.lit("*"), F.col("word")).alias("full"), F.lit(True).alias("word")),
                          allowMissingColumns=True))
    # Very common expressions are dealt over several keys, in case the rules are too many to broadcast.
    salts = 8
    expanded = expanded.select("id", "host", "path", "digest", F.left("digest", F.lit(8)).alias("prefix"),
                               F.pmod(F.xxhash64("id", "url"), F.lit(salts)).cast("int").alias("salt"), "url")
    table = table.select("full", "found", "word", F.left("full", F.lit(8)).alias("prefix"),
                         F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    hits = expanded.join(table, ["prefix", "salt"], "left").withColumn("same", F.col("digest") == F.col("full"))
    judged = (hits.groupBy("id", "url", "host", "path")
              .agg(F.max(F.when(F.col("same") & ~F.col("word"), F.col("found"))).alias("best"),
                   F.coalesce(F.max(F.col("same") & F.col("word")), F.lit(False)).alias("marked")))
    otherwise = F.when(F.col("marked") | (F.col("host") == ""), "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", otherwise).alias("verdict"))


def page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page, by the rules above."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return filter_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
