"""Item-item similarity from one pair join.

Every measure is an expression over exact integer sums: per item n (raters),
s = sum x, q = sum x^2; per co-rated pair c (co-raters), d = sum x_a x_b and the
co-raters' sums sa_c, sb_c. The pair sums come from one self-join of the
preferences on the user with ``a < b`` (the upper triangle), aggregated at once;
a heavy user's pairs are spread over many tasks (see :func:`self_pairs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .expand import self_pairs

MEASURES = ("pearson", "cosine", "cooccurrence", "tanimoto", "city_block", "euclidean", "loglikelihood")


def cap_user_prefs(prefs: DataFrame, k: int, seed: int, user="uid", item="gid") -> DataFrame:
    """At most ``k`` prefs per user, chosen repeatably by a hash of (seed, user, item).

    This bounds the pair join: a user with n prefs yields n(n-1)/2 pairs.
    """
    from .topn import sample_n
    return sample_n(prefs, user, item, k, seed)


def item_stats(prefs: DataFrame, item="gid", x="x") -> DataFrame:
    return prefs.groupBy(item).agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("s"),
                                   F.sum(F.col(x) * F.col(x)).alias("q"))


def pair_sums(prefs: DataFrame, user="uid", item="gid", x="x") -> DataFrame:
    """(item_a, item_b, c, d, sa_c, sb_c) for item_a < item_b co-rated by a user."""
    p = prefs.select(F.col(user).alias("_u"), F.col(item).alias("_item"), F.col(x).alias("_v"))
    pairs = self_pairs(p, "_u", "_item", "_v").select("item_a", "item_b", F.col("va").alias("xa"),
                                                        F.col("vb").alias("xb"))
    return pairs.groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("c"), F.sum(F.col("xa") * F.col("xb")).alias("d"),
        F.sum("xa").alias("sa_c"), F.sum("xb").alias("sb_c"))


def pair_stats(prefs: DataFrame, user="uid", item="gid", x="x") -> DataFrame:
    """Pair sums joined with both items' own sums: the input of every measure."""
    stats = item_stats(prefs, item, x)
    sa = stats.select(F.col(item).alias("item_a"), F.col("n").alias("n_a"), F.col("s").alias("s_a"),
                      F.col("q").alias("q_a"))
    sb = stats.select(F.col(item).alias("item_b"), F.col("n").alias("n_b"), F.col("s").alias("s_b"),
                      F.col("q").alias("q_b"))
    return pair_sums(prefs, user, item, x).join(sa, "item_a").join(sb, "item_b").select(
        "item_a", "item_b", "c", "d", "sa_c", "sb_c", "n_a", "s_a", "q_a", "n_b", "s_b", "q_b")


def _dec(c):
    return F.col(c).cast("decimal(38,0)")


def pearson():
    """Cosine of the item vectors centred on each item's mean over its own raters.

    num = na nb d - na sb sa_c - nb sa sb_c + c sa sb, V = n q - s^2, both exact
    in decimal(38,0); sim = num / sqrt(na nb Va Vb). Null when a V is 0.
    """
    num = (_dec("n_a") * _dec("n_b") * _dec("d") - _dec("n_a") * _dec("s_b") * _dec("sa_c")
           - _dec("n_b") * _dec("s_a") * _dec("sb_c") + _dec("c") * _dec("s_a") * _dec("s_b"))
    va = _dec("n_a") * _dec("q_a") - _dec("s_a") * _dec("s_a")
    vb = _dec("n_b") * _dec("q_b") - _dec("s_b") * _dec("s_b")
    den = (F.sqrt(F.col("n_a").cast("double") * F.col("n_b").cast("double"))
           * F.sqrt(va.cast("double")) * F.sqrt(vb.cast("double")))
    return F.when((va > 0) & (vb > 0), num.cast("double") / den)


def cosine():
    return F.col("d").cast("double") / (F.sqrt(F.col("q_a").cast("double")) * F.sqrt(F.col("q_b").cast("double")))


def cooccurrence():
    return F.col("c").cast("double")


def tanimoto():
    return F.col("c").cast("double") / (F.col("n_a") + F.col("n_b") - F.col("c")).cast("double")


def city_block():
    return F.lit(1.0) / (F.lit(1) + F.col("n_a") + F.col("n_b") - F.col("c") * 2).cast("double")


def euclidean():
    """1 / (1 + sqrt(Qa - 2D + Qb)) in rating units (x / 1000); negative radicand -> 0."""
    rad = (F.col("q_a") - F.col("d") * 2 + F.col("q_b")).cast("double") / F.lit(1e6)
    return F.lit(1.0) / (F.lit(1.0) + F.sqrt(F.greatest(rad, F.lit(0.0))))


def _cell(k, row, col, n):
    """k ln(k N / (row col)), 0 when k = 0."""
    k = k.cast("double")
    return F.when(k > 0, k * F.log(k * n.cast("double") / (row.cast("double") * col.cast("double")))).otherwise(
        F.lit(0.0))


def loglikelihood(n_users: int):
    """1 - 1/(1 + G), G = 2 sum k ln(k N / (row col)) over the 2x2 table of rater
    sets (k11 = c, k12 = n_a - c, k21 = n_b - c, k22 = N - n_a - n_b + c), 0 ln 0 = 0.
    The per-cell form avoids the cancellation of the entropy form."""
    n = F.lit(int(n_users)).cast("bigint")
    na, nb, c = F.col("n_a"), F.col("n_b"), F.col("c")
    g = F.lit(2.0) * (_cell(c, na, nb, n) + _cell(na - c, na, n - nb, n)
                      + _cell(nb - c, n - na, nb, n) + _cell(n - na - nb + c, n - na, n - nb, n))
    return F.lit(1.0) - F.lit(1.0) / (F.lit(1.0) + g)


def measure(name: str, n_users: int | None = None):
    if name == "loglikelihood":
        return loglikelihood(n_users)
    return {"pearson": pearson, "cosine": cosine, "cooccurrence": cooccurrence, "tanimoto": tanimoto,
            "city_block": city_block, "euclidean": euclidean}[name]()


def count_users(prefs: DataFrame, user="uid") -> int:
    """Number of distinct users: one scalar, the N of the log-likelihood table."""
    return prefs.select(user).distinct().count()


def similarity(stats: DataFrame, name: str, n_users: int | None = None) -> DataFrame:
    """(item_a, item_b, sim) for one measure. Log-likelihood needs the number of users."""
    out = stats.select("item_a", "item_b", measure(name, n_users).alias("sim"))
    return out.filter(F.col("sim").isNotNull()) if name == "pearson" else out


def mirror(sims: DataFrame, a="item_a", b="item_b") -> DataFrame:
    """Both directions of an upper-triangle similarity: (item, other, sim). A row is read once
    and then doubled, so the pair sums and the measure over them are not worked out twice."""
    ways = [F.struct(F.col(x).alias("item"), F.col(y).alias("other"), F.col("sim").alias("sim")) for x, y in ((a, b), (b, a))]
    return sims.select(F.inline(F.array(*ways)))
