"""Queries over posts: busiest day per location, counts and shares per day, hashtag
peaks and co-occurrence, ingestion quality, latest author profiles, and sketch-based
estimates (distinct counts, percentiles, heavy hitters, sampling).

Rows with the same tweet_id are copies. Post times are text and only
``year-month-day hour:minute:second`` values (padding optional) are usable.
The location ``Everywhere`` alone holds about a tenth of the posts, so every per-location
step aggregates partially before its shuffle and never gathers a location's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakstats.functions import normalized_location, normalized_tags, post_time, utc_day
from peakstats.operators import top_per_group
from peakstats.sources import read_table


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweets")


def with_post_time(posts: DataFrame) -> DataFrame:
    """Posts with a usable post time: adds ``posted_at`` (UTC) and ``day``; drops the rest."""
    return (posts.withColumn("posted_at", post_time("posted_text"))
            .filter(F.col("posted_at").isNotNull())
            .withColumn("day", utc_day("posted_at")))


def distinct_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Each post once, keeping ``columns`` (all when none are named).

    Rows sharing a tweet_id are copies, so removing duplicates of the projected rows gives
    one row per post; grouping on the whole projected row is a hash aggregation with no
    buffers, where keeping the first value per tweet_id would need a sort-based one."""
    return (posts.select(*columns) if columns else posts).dropDuplicates()


# DuckDB form of the post-time parse used by the equivalent SQL below.
_POSTED_AT_SQL = """CASE WHEN regexp_full_match(posted_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
  THEN try_cast(format('{:04d}-{:02d}-{:02d} {:02d}:{:02d}:{:02d}',
         split_part(split_part(posted_text, ' ', 1), '-', 1)::INT, split_part(split_part(posted_text, ' ', 1), '-', 2)::INT,
         split_part(split_part(posted_text, ' ', 1), '-', 3)::INT, split_part(split_part(posted_text, ' ', 2), ':', 1)::INT,
         split_part(split_part(posted_text, ' ', 2), ':', 2)::INT, split_part(split_part(posted_text, ' ', 2), ':', 3)::INT)
       AS TIMESTAMP) END"""

_LOCATION_SQL = "nullif(lower(regexp_replace(user_location, '^\\s+|\\s+$', '', 'g')), '')"

_VALID_CTE = f"""
p AS (SELECT *, {_POSTED_AT_SQL} AS posted_at FROM tweets),
v AS (SELECT *, CAST(posted_at AS DATE) AS day FROM p WHERE posted_at IS NOT NULL)
"""

# ---------------------------------------------------------------- busiest day per location

def location_day_counts_of(posts: DataFrame) -> DataFrame:
    """Rows per (user_location, day) over every row with a usable post time, repeats
    included; locations compared exactly, null as its own group."""
    return with_post_time(posts).groupBy("user_location", "day").agg(F.count(F.lit(1)).alias("posts"))


def tweet_counts_by_location_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of posts per user location and day."""
    return location_day_counts_of(_posts(spark, tables_dir))


TWEET_COUNTS_BY_LOCATION_DAY_SQL = f"""
WITH {_VALID_CTE}
SELECT user_location, day, count(*)::BIGINT AS posts FROM v GROUP BY user_location, day
"""


def peak_tweet_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each user location (exact text, null included), the day with the most posts
    (ties: earliest day)."""
    return peak_tweet_day_of(_posts(spark, tables_dir))


def peak_tweet_day_of(posts: DataFrame) -> DataFrame:
    """``peak_tweet_day`` over a DataFrame of posts."""
    counts = location_day_counts_of(posts)
    return top_per_group(counts, ["user_location"], [F.col("posts").desc(), F.col("day").asc()]) \
        .select("user_location", "day")


PEAK_TWEET_DAY_SQL = f"""
WITH {_VALID_CTE},
c AS (SELECT user_location, day, count(*) AS posts FROM v GROUP BY 1, 2)
SELECT user_location, day FROM (
  SELECT *, row_number() OVER (PARTITION BY user_location ORDER BY posts DESC, day) AS rn FROM c) t WHERE rn = 1
"""


def location_peak_day_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each location ignoring case and surrounding spaces, the day with the most
    distinct posts (ties: earliest)."""
    rows = (with_post_time(_posts(spark, tables_dir))
            .select(normalized_location("user_location").alias("location"), "day", "tweet_id")
            .filter(F.col("location").isNotNull()).dropDuplicates())
    counts = rows.groupBy("location", "day").agg(F.count(F.lit(1)).alias("posts"))
    return top_per_group(counts, ["location"], [F.col("posts").desc(), F.col("day").asc()]) \
        .select("location", "day", "posts")


LOCATION_PEAK_DAY_NORMALIZED_SQL = f"""
WITH {_VALID_CTE},
c AS (SELECT {_LOCATION_SQL} AS location, day, count(DISTINCT tweet_id)::BIGINT AS posts FROM v
      WHERE {_LOCATION_SQL} IS NOT NULL GROUP BY 1, 2)
SELECT location, day, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY posts DESC, day) AS rn FROM c) t WHERE rn = 1
"""


def location_hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each normalized location, the UTC hour of day with the most distinct posts
    (ties: smallest hour), its posts, and the location's total of distinct valid posts."""
    rows = (with_post_time(distinct_posts(_posts(spark, tables_dir), "tweet_id", "user_location", "posted_text"))
            .select(normalized_location("user_location").alias("location"),
                    (F.floor(F.unix_micros("posted_at") / 3_600_000_000) % 24).cast("int").alias("hour"))
            .filter(F.col("location").isNotNull()))
    per_hour = rows.groupBy("location", "hour").agg(F.count(F.lit(1)).alias("posts"))
    with_total = per_hour.withColumn("total", F.sum("posts").over(Window.partitionBy("location")))
    return top_per_group(with_total, ["location"], [F.col("posts").desc(), F.col("hour").asc()]) \
        .select("location", "hour", "posts", "total")


LOCATION_HOUR_OF_DAY_PROFILE_SQL = f"""
WITH {_VALID_CTE},
d AS (SELECT DISTINCT tweet_id, {_LOCATION_SQL} AS location, hour(posted_at)::INT AS hour FROM v),
c AS (SELECT location, hour, count(*)::BIGINT AS posts FROM d WHERE location IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, sum(posts) OVER (PARTITION BY location)::BIGINT AS total FROM c)
SELECT location, hour, posts, total FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY posts DESC, hour) AS rn FROM t) x WHERE rn = 1
"""

# ---------------------------------------------------------------- hashtags

def post_tags_of(posts: DataFrame) -> DataFrame:
    """One row per (tweet_id, tag) with lower-cased, non-empty tags, each once per post."""
    return (posts.select("tweet_id", F.explode(normalized_tags("hashtags")).alias("tag"))
            .dropDuplicates(["tweet_id", "tag"]))


def _tag_day_counts(posts: DataFrame) -> DataFrame:
    valid = with_post_time(posts).select("tweet_id", "day", "hashtags")
    tagged = (valid.select("tweet_id", "day", F.explode(normalized_tags("hashtags")).alias("tag"))
              .dropDuplicates(["tag", "day", "tweet_id"]))
    return tagged.groupBy("tag", "day").agg(F.count(F.lit(1)).alias("posts"))


def hashtag_peak_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each hashtag regardless of case, the day it appeared in the most distinct posts
    (ties: earliest), with that count."""
    counts = _tag_day_counts(_posts(spark, tables_dir))
    return top_per_group(counts, ["tag"], [F.col("posts").desc(), F.col("day").asc()]) \
        .select("tag", "day", "posts")


_TAG_DAY_CTE = f"""
{_VALID_CTE},
tg AS (SELECT DISTINCT tweet_id, day, lower(unnest(hashtags)) AS tag FROM v),
c AS (SELECT tag, day, count(DISTINCT tweet_id)::BIGINT AS posts FROM tg WHERE tag IS NOT NULL AND tag <> ''
      GROUP BY 1, 2)
"""

HASHTAG_PEAK_DAY_SQL = f"""
WITH {_TAG_DAY_CTE}
SELECT tag, day, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY tag ORDER BY posts DESC, day) AS rn FROM c) t WHERE rn = 1
"""


def top_hashtags_per_day(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most used hashtags of each day, case-insensitive, over distinct posts
    (ties: smallest tag), with their rank."""
    counts = _tag_day_counts(_posts(spark, tables_dir))
    return top_per_group(counts, ["day"], [F.col("posts").desc(), F.col("tag").asc()], k=k,
                         rank_col="rank").select("day", "rank", "tag", "posts")


TOP_HASHTAGS_PER_DAY_SQL = f"""
WITH {_TAG_DAY_CTE}
SELECT day, rank, tag, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, tag)::INT AS rank FROM c) t WHERE rank <= 5
"""


def hashtag_cooccurrence_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct posts use each unordered pair of different hashtags
    (case-insensitive), as (tag_a, tag_b) with tag_a < tag_b.

    The pairs of one post are formed from that post's own (short) tag array with
    higher-order functions, so no join or shuffle is needed before the final count."""
    tags = F.array_sort(normalized_tags("hashtags"))
    pairs = F.flatten(F.transform(
        tags, lambda a, i: F.transform(F.slice(tags, i + 2, F.size(tags)),
                                       lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    rows = distinct_posts(_posts(spark, tables_dir), "tweet_id", "hashtags").select(F.explode(pairs).alias("p"))
    return rows.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")) \
        .agg(F.count(F.lit(1)).alias("posts"))


HASHTAG_COOCCURRENCE_PAIRS_SQL = """
WITH t AS (SELECT DISTINCT tweet_id, lower(unnest(hashtags)) AS tag FROM tweets),
tt AS (SELECT * FROM t WHERE tag IS NOT NULL AND tag <> '')
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.tweet_id)::BIGINT AS posts
FROM tt a JOIN tt b ON a.tweet_id = b.tweet_id AND a.tag < b.tag GROUP BY 1, 2
"""

# ---------------------------------------------------------------- daily shares

def tweet_daily_source_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and posting app (exact text, null as its own group): distinct posts and their
    share of the day's distinct posts."""
    rows = with_post_time(distinct_posts(_posts(spark, tables_dir), "tweet_id", "posted_text", "source"))
    per_source = rows.groupBy("day", "source").agg(F.count(F.lit(1)).alias("posts"))
    day_total = F.sum("posts").over(Window.partitionBy("day"))
    return per_source.select("day", "source", "posts", (F.col("posts") / day_total).alias("share"))


TWEET_DAILY_SOURCE_SHARE_SQL = f"""
WITH {_VALID_CTE},
d AS (SELECT DISTINCT tweet_id, day, source FROM v),
c AS (SELECT day, source, count(*)::BIGINT AS posts FROM d GROUP BY 1, 2)
SELECT day, source, posts, posts / sum(posts) OVER (PARTITION BY day) AS share FROM c
"""


def verified_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: distinct posts, the share by verified accounts, the share marked as
    retweets, and distinct authors."""
    rows = with_post_time(distinct_posts(_posts(spark, tables_dir), "tweet_id", "posted_text", "user_verified",
                                         "is_retweet", "user_name"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(F.col("user_verified").cast("double")).alias("verified_share"),
        F.avg(F.col("is_retweet").cast("double")).alias("retweet_share"),
        F.count_distinct("user_name").alias("authors"))


VERIFIED_SHARE_DAILY_SQL = f"""
WITH {_VALID_CTE},
d AS (SELECT DISTINCT tweet_id, day, user_verified, is_retweet, user_name FROM v)
SELECT day, count(*)::BIGINT AS posts, avg(user_verified::INT::DOUBLE) AS verified_share,
       avg(is_retweet::INT::DOUBLE) AS retweet_share, count(DISTINCT user_name)::BIGINT AS authors
FROM d GROUP BY day
"""

# ---------------------------------------------------------------- ingestion quality and typing

def post_time_status(text) -> F.Column:
    """'missing' (null or blank), 'valid' (usable post time) or 'rejected'."""
    t = F.col(text) if isinstance(text, str) else text
    return (F.when(t.isNull() | (F.trim(t) == ""), F.lit("missing"))
            .when(post_time(t).isNotNull(), F.lit("valid"))
            .otherwise(F.lit("rejected")))


def tweet_time_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of ingestion and post-time status: rows received and repeats among them."""
    rows = _posts(spark, tables_dir).select(
        utc_day("ingested_at").alias("ingest_day"), post_time_status("posted_text").alias("status"),
        "tweet_id")
    per_id = rows.groupBy("ingest_day", "status", "tweet_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("ingest_day", "status").agg(
        F.sum("n").alias("rows"), (F.sum("n") - F.count(F.lit(1))).alias("repeats"))


TWEET_TIME_VALIDATION_SUMMARY_SQL = f"""
WITH p AS (SELECT *, {_POSTED_AT_SQL} AS posted_at FROM tweets),
s AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_day, tweet_id,
             CASE WHEN posted_text IS NULL OR trim(posted_text) = '' THEN 'missing'
                  WHEN posted_at IS NOT NULL THEN 'valid' ELSE 'rejected' END AS status FROM p)
SELECT ingest_day, status, count(*)::BIGINT AS rows, (count(*) - count(DISTINCT tweet_id))::BIGINT AS repeats
FROM s GROUP BY 1, 2
"""

CLEAN_TWEET_COLUMNS = ["tweet_id", "user_name", "user_location", "posted_at", "body", "hashtags",
                       "source", "is_retweet", "ingested_at"]


def split_tweets(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean posts, quarantined posts): each tweet_id once, with the columns of the clean
    table; posts whose post time does not parse go to quarantine (with their raw
    ``posted_text`` and a reason), the rest get ``posted_at`` (UTC)."""
    kept = [c for c in CLEAN_TWEET_COLUMNS if c != "posted_at"] + ["posted_text"]
    once = distinct_posts(posts, *kept).withColumn("posted_at", post_time("posted_text"))
    quarantine = (once.filter(F.col("posted_at").isNull()).drop("posted_at")
                  .withColumn("reason", F.concat(F.lit("post time is "),
                                                 post_time_status("posted_text"))))
    clean = once.filter(F.col("posted_at").isNotNull()).select(*CLEAN_TWEET_COLUMNS)
    return clean, quarantine


def clean_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested posts, one per tweet_id, with parsed UTC post times; text untouched."""
    return split_tweets(_posts(spark, tables_dir))[0]


CLEAN_TWEETS_SQL = f"""
WITH p AS (SELECT DISTINCT tweet_id, user_name, user_location, {_POSTED_AT_SQL} AS posted_at, body, hashtags,
                  source, is_retweet, ingested_at FROM tweets)
SELECT * FROM p WHERE posted_at IS NOT NULL
"""

PROFILE_COLUMNS = ["user_location", "user_description", "user_created", "user_followers",
                   "user_friends", "user_favourites", "user_verified"]


def sentiment_words_of(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """``sentiment_words`` over DataFrames of posts and their labels."""
    few = posts.select("tweet_id", "body").join(labels.select("tweet_id", "sentiment"), "tweet_id").dropDuplicates(["tweet_id"])
    pieces = F.filter(F.split("body", r"[\t-\r\x{85}\p{Z}]+"), lambda piece: ~piece.rlike("^(?i)(#|https?://)"))
    runs = F.regexp_extract_all(F.array_join(pieces, " "), F.lit(r"\p{L}+"), F.lit(0))
    words = few.select("sentiment", F.explode(F.array_distinct(F.transform(runs, F.lower))).alias("word"))

    posts_with_label = {r["sentiment"]: r["count"] for r in few.groupBy("sentiment").count().collect()}

    def lean(sentiment: str):
        return F.log((F.col(sentiment) + 0.5) / F.lit(posts_with_label.get(sentiment, 0) + 1))

    counts = words.groupBy("word").agg(*[F.count_if(F.col("sentiment") == s).alias(s) for s in ("negative", "neutral", "positive")])
    return counts.withColumn("lean", F.round(lean("positive") - lean("negative"), 6))


def sentiment_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word of the labelled posts, how many negative, neutral and positive posts contain it, and to
    which side it leans (above 0: positive).

    Words are runs of letters, whatever their case; hashtags and links are left out. The lean is the
    logarithm of the word's share among positive posts over that among negative ones."""
    return sentiment_words_of(_posts(spark, tables_dir), read_table(spark, tables_dir, "tweet_labels"))


SENTIMENT_WORDS_SQL = r"""
WITH d AS (SELECT tweet_id, any_value(body) AS body, any_value(sentiment) AS sentiment FROM tweets JOIN tweet_labels USING (tweet_id) GROUP BY 1),
p AS (SELECT tweet_id, sentiment, unnest(regexp_split_to_array(body, '[\t-\r\x{85}\p{Z}]+')) AS piece FROM d),
w AS (SELECT DISTINCT tweet_id, sentiment, lower(unnest(regexp_extract_all(piece, '\p{L}+'))) AS word FROM p
      WHERE NOT regexp_matches(piece, '^(#|https?://)', 'i')),
n AS (SELECT count(*) FILTER (sentiment = 'negative') AS neg, count(*) FILTER (sentiment = 'positive') AS pos FROM d),
c AS (SELECT word, count(*) FILTER (sentiment = 'negative') AS negative, count(*) FILTER (sentiment = 'neutral') AS neutral,
             count(*) FILTER (sentiment = 'positive') AS positive FROM w GROUP BY word)
SELECT c.*, round(ln((positive + 0.5) / (pos + 1)) - ln((negative + 0.5) / (neg + 1)), 6) AS lean FROM c, n
"""


def user_profiles_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per author: the profile fields of the author's most recently ingested post
    (ties: largest tweet_id) and the number of distinct posts. A single partial-then-final
    aggregation, so a very active account never lands in one task whole."""
    return user_profiles_of(_posts(spark, tables_dir))


def user_profiles_of(posts: DataFrame) -> DataFrame:
    """``user_profiles_latest`` over a DataFrame of posts."""
    return profile_versions_of(posts).drop("profile_ingested_at", "profile_tweet_id")


def profile_versions_of(posts: DataFrame) -> DataFrame:
    """Latest profile per author with the ingestion time and tweet id that chose it, so
    that later merges can keep whichever version is newer."""
    once = distinct_posts(posts, "tweet_id", "user_name", *PROFILE_COLUMNS, "ingested_at")
    latest = F.max_by(F.struct(*PROFILE_COLUMNS, "ingested_at", "tweet_id"), F.struct("ingested_at", "tweet_id"))
    return (once.groupBy("user_name").agg(latest.alias("_p"), F.count(F.lit(1)).alias("posts"))
            .select("user_name", *[F.col(f"_p.{c}").alias(c) for c in PROFILE_COLUMNS], "posts",
                    F.col("_p.ingested_at").alias("profile_ingested_at"),
                    F.col("_p.tweet_id").alias("profile_tweet_id")))


USER_PROFILES_LATEST_SQL = """
WITH d AS (SELECT DISTINCT ON (tweet_id) * FROM tweets),
r AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY ingested_at DESC, tweet_id DESC) AS rn,
             count(*) OVER (PARTITION BY user_name) AS posts FROM d)
SELECT user_name, user_location, user_description, user_created, user_followers, user_friends,
       user_favourites, user_verified, posts::BIGINT AS posts FROM r WHERE rn = 1
"""

# ---------------------------------------------------------------- sketches and sampling

def approx_distinct_authors_per_location_day(spark: SparkSession, tables_dir: str,
                                             lg_k: int = 13) -> DataFrame:
    """Estimated distinct authors per normalized location and day. The sketches merge across
    partitions; those of few authors hold just these, larger ones at most 2^``lg_k`` slots
    (a relative standard error of about 1 percent)."""
    rows = (with_post_time(_posts(spark, tables_dir))
            .select(normalized_location("user_location").alias("location"), "day", "user_name")
            .filter(F.col("location").isNotNull()))
    return rows.groupBy("location", "day").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("user_name", lg_k)), F.lit(1)).alias("authors"))


def approx_distinct_locations_per_day(spark: SparkSession, tables_dir: str,
                                      rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct normalized locations posting each day."""
    rows = (with_post_time(_posts(spark, tables_dir))
            .select("day", normalized_location("user_location").alias("location"))
            .filter(F.col("location").isNotNull()))
    return rows.groupBy("day").agg(F.approx_count_distinct("location", rsd).alias("locations"))


def approx_follower_percentiles_by_location(spark: SparkSession, tables_dir: str,
                                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile follower counts of the authors of each
    normalized location; each author counts once per location with the follower count of
    the author's latest ingested post (ties: largest tweet_id)."""
    posts = _posts(spark, tables_dir)
    followers = posts.groupBy("user_name").agg(
        F.max_by("user_followers", F.struct("ingested_at", "tweet_id")).alias("followers"))
    members = (posts.select(normalized_location("user_location").alias("location"), "user_name")
               .filter(F.col("location").isNotNull()).dropDuplicates())
    q = F.percentile_approx("followers", [0.5, 0.99], accuracy)
    return (members.join(followers, "user_name")
            .groupBy("location").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("location", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


def approx_heavy_hitter_hashtags(spark: SparkSession, tables_dir: str,
                                 share: float = 0.01) -> DataFrame:
    """Hashtags making up at least ``share`` of all hashtag uses (a use is a tag in a
    distinct post, case-insensitive), with their use counts. Counts are exact here:
    tag counting is a partially aggregated hash aggregation whose size is the tag vocabulary,
    and the total is a scalar subquery."""
    uses = post_tags_of(_posts(spark, tables_dir))
    counts = uses.groupBy("tag").agg(F.count(F.lit(1)).alias("uses"))
    total = uses.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("uses") >= F.lit(share) * total)


def sampled_location_post_estimate(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                                   seed: int = 17) -> DataFrame:
    """Estimated distinct posts per normalized location from a Bernoulli sample that keeps
    each distinct post with probability ``fraction``; estimate = sampled posts / fraction.

    The keep decision hashes tweet_id with ``seed``, so copies of a post agree and a
    recomputed task (after an executor loss) draws the same sample."""
    posts = (_posts(spark, tables_dir)
             .select("tweet_id", normalized_location("user_location").alias("location"))
             .filter(F.col("location").isNotNull()))
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("tweet_id")), F.lit(1 << 30)).cast("double") / float(1 << 30))
    sampled = posts.filter(u < fraction).dropDuplicates()
    return sampled.groupBy("location").agg(
        F.round(F.count(F.lit(1)) / F.lit(fraction)).cast("long").alias("estimate"))
