"""What people write about: the words that set each category's tips apart from all other tips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import normalise_tag, split_list
from revlens.operators.ranking import top_k_per_group
from revlens.plans.cleaning import dedupe_tips
from revlens.session import ensure_checkpoint_dir

# A letter with the letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def category_tip_words(business: DataFrame, tip: DataFrame, k: int = 20) -> DataFrame:
    """Per category, the ``k`` words found in more of its tips than their share of all tips lets expect.

    A tip counts once per distinct lower-cased word and in each category of its
    business. ``surplus`` is the number of the category's tips with the word less
    the number expected; it is compared as a whole number, so ties are real.
    Repeated tip rows count once; tips without words or of unknown businesses do
    not count. Words are counted per business before categories multiply them.
    """
    ensure_checkpoint_dir(tip.sparkSession)
    known = business.select("business_id", F.coalesce(split_list("categories"), F.array()).alias("_c"))
    tags = F.explode(F.array_distinct(F.transform("_c", normalise_tag)))
    tagged = known.select("business_id", tags.alias("category")).where("category != ''").distinct()

    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower))
    tips = dedupe_tips(tip).select("business_id", words.alias("_words")).where(F.size("_words") > 0)
    tips = tips.join(known.select("business_id").distinct(), "business_id", "left_semi")
    # The empty word stands for the tip itself, so one pass counts tips and words.
    with_tip = F.explode(F.concat(F.array(F.lit("")), "_words"))
    counts = tips.select("business_id", with_tip.alias("word")).groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.checkpoint()

    totals = counts.groupBy("word").agg(F.sum("_n").alias("_all"))
    n = F.lit(counts.where("word = ''").agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0])
    here = tagged.join(counts, "business_id").groupBy("category", "word").agg(F.sum("_n").alias("tips"))
    sizes = here.where("word = ''").select("category", F.col("tips").alias("_size"))
    rated = here.where("word != ''").join(totals, "word").join(sizes, "category")

    def whole(c) -> F.Column:
        return c.cast("decimal(18,0)")

    surplus = whole(F.col("tips")) * whole(n) - whole(F.col("_size")) * whole(F.col("_all"))
    rated = rated.withColumn("_surplus", surplus).where("_surplus > 0")
    best = top_k_per_group(rated, ["category"], [F.desc("_surplus"), F.asc("word")], k)
    return best.select("category", "rank", "word", "tips", (F.col("_surplus").cast("double") / n).alias("surplus"))


# The same answer in DuckDB SQL.

CATEGORY_TIP_WORDS_SQL = r"""
WITH t AS (
  SELECT row_number() OVER () AS id, business_id,
         list_distinct(list_transform(regexp_extract_all(text, '\p{L}[\p{L}\p{M}]*'), lambda x: lower(x))) AS words
  FROM (SELECT DISTINCT * FROM tip) WHERE business_id IN (SELECT business_id FROM business)),
tips AS (SELECT * FROM t WHERE len(words) > 0),
tagged AS (SELECT DISTINCT business_id, lower(trim(c)) AS category
           FROM (SELECT business_id, unnest(regexp_split_to_array(categories, ',\s*')) AS c FROM business)
           WHERE trim(c) <> ''),
w AS (SELECT id, business_id, unnest(words) AS word FROM tips),
a AS (SELECT word, count(*) AS n FROM w GROUP BY word),
c AS (SELECT category, count(*) AS n FROM tips JOIN tagged USING (business_id) GROUP BY category),
p AS (SELECT category, word, count(*) AS tips FROM w JOIN tagged USING (business_id) GROUP BY ALL),
s AS (SELECT p.*, p.tips::HUGEINT * (SELECT count(*) FROM tips) - c.n::HUGEINT * a.n AS surplus
      FROM p JOIN a USING (word) JOIN c USING (category))
SELECT category, row_number() OVER (PARTITION BY category ORDER BY surplus DESC, word) AS rank, word, tips,
       surplus / (SELECT count(*) FROM tips) AS surplus
FROM s WHERE surplus > 0 QUALIFY rank <= 20
"""
