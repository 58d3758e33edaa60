"""Lexicon-and-rules sentiment scoring as a Spark job.

Each text is scored by the rules of Hutto and Gilbert (2014): a word's lexicon
valence is adjusted for capitals, preceding degree words, negation, "never
so", hedges ("kind of"), "least" and a contrastive "but"; the sum is raised by
emphatic punctuation and squashed to [-1, 1] by ``S / sqrt(S^2 + 15)``.

Plan shape (no Python on the executors):

1. One pattern cuts the scoring tokens from each text; they are lower-cased
   together.  Review-level facts (mixed capitals, first "but", punctuation
   emphasis, token count) are computed on their array, in the same row.
2. ``posexplode_outer`` turns tokens into rows; this is a narrow step, so all
   rows of one text stay in the task that read it.  A row names the token's
   neighbours by their places in the array, so Spark copies them for the rows
   that are left after the first look-up only.
3. A broadcast hash join with the lexicon looks up each token; rows whose token
   has no valence are dropped except one anchor row per text.  Three more
   broadcast lookups fetch the predecessors' entries for the surviving rows.
4. The per-token value is plain column arithmetic; a ``groupBy`` on the text
   key sums it.  Values are summed as integers of 1e-9 so the result does not
   depend on summation order.  When the input is already hash-partitioned by
   the key (as validated reviews are), the aggregate adds no shuffle, and the
   partial aggregate collapses each text to one row before any exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.parsing import round_half_up
from reviewlens.functions.text import (
    ASCII_PUNCTUATION,
    WHITE_SPACE_CLASS,
    count_char,
    is_upper,
)

# Rule constants of the scoring model (Hutto and Gilbert 2014).
CAPS_INCREMENT = 0.733  # an upper-case word among mixed-case text
NEGATION_SCALAR = -0.74  # a negator before the word
HEDGE_DECREMENT = 0.293  # "kind of" / "sort of" before the word
DISTANCE_SCALE = {1: 1.0, 2: 0.95, 3: 0.9}  # weight of a degree word 1, 2, 3 places back
NEVER_SO_SCALAR_D2 = 1.5  # "never so/this" directly before the word
NEVER_SO_SCALAR_D3 = 1.25  # "never so/this" one place earlier, or "so/this" directly before
BUT_BEFORE, BUT_AFTER = 0.5, 1.5  # words before and after the first "but"
EXCLAMATION_EACH, EXCLAMATION_MAX = 0.292, 4  # per "!", counted up to four
QUESTION_EACH, QUESTION_MANY = 0.18, 0.96  # per "?" for two or three, flat above three
NORMALIZATION_ALPHA = 15.0  # compound = S / sqrt(S^2 + alpha)

RULE_WORDS = ("never", "so", "this", "kind", "sort", "of", "least", "at", "very")  # told apart by their place here

NANO = 1_000_000_000  # values are summed as integers of 1e-9


_PUNCT = "".join(f"\\{c}" for c in ASCII_PUNCTUATION)
_INNER, _EDGE = f"[^{WHITE_SPACE_CLASS}]", f"[^{WHITE_SPACE_CLASS}{_PUNCT}]"
SCORING_TOKEN_PATTERN = "|".join([
    f"[a-zA-Z0-9]{{2,}}+(?=[ \\n]|[{_PUNCT}]*+(?!{_INNER}))",  # most words, found fast; the next form has them too
    f"{_EDGE}{_INNER}*{_EDGE}",  # from a word's first to its last character that is no punctuation
    f"(?<!{_INNER})(?={_INNER}{{2}})[{_PUNCT}]*{_EDGE}?[{_PUNCT}]*(?!{_INNER})",  # a whole word with one or none of them
])


def scoring_tokens(text: Column) -> Column:
    """White-space words longer than one character, outer ASCII punctuation
    stripped when at least two characters remain (so ``:)`` survives)."""
    return F.regexp_extract_all(text, F.lit(SCORING_TOKEN_PATTERN), 0)


def _emphasis_nano(text: Column) -> Column:
    bangs = F.least(count_char(text, "!"), F.lit(EXCLAMATION_MAX))
    quests = count_char(text, "?")
    q = (
        F.when(quests > 3, F.lit(int(QUESTION_MANY * NANO)))
        .when(quests > 1, quests * F.lit(int(QUESTION_EACH * NANO)))
        .otherwise(F.lit(0))
    )
    return (bangs * F.lit(int(EXCLAMATION_EACH * NANO)) + q).cast("bigint")


_LEX_COLS = ("term", "val", "boost", "neg")


def _lexicon_side(lexicon: DataFrame, release: str | None) -> DataFrame:
    """The lexicon under neutral column names.  All four lookups join this same
    plan, so Spark builds and ships one broadcast and reuses it."""
    return lexicon.select(
        *([F.col(release).alias("lx_release")] if release else []),
        F.col("term").alias("lx_term"),
        F.col("valence").alias("lx_val"),
        F.col("boost").alias("lx_boost"),
        F.col("is_negator").alias("lx_neg"),
    )


def _lookup(df: DataFrame, side: DataFrame, key: Column, suffix: str, release: str | None) -> DataFrame:
    same_list = [F.col(release) == F.col("lx_release")] if release else []
    joined = df.join(side, [key == F.col("lx_term"), *same_list], "left").drop("lx_release")
    return joined.withColumnsRenamed({f"lx_{c}": f"{c}{suffix}" for c in _LEX_COLS})


def token_rows(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    lexicon: DataFrame,
    carry: Sequence[str] = (),
    release: str | None = None,
) -> DataFrame:
    """One row per sentiment-bearing token (plus one anchor row per text).

    Output: keys, carry, n_tok, emph_nano, pos, tok, the token's own lexicon
    entry and those of its three predecessors, and what the rules ask about them.
    """
    text = F.col(text_col)
    carried = [F.col(c).alias(f"_{c}") for c in carry]
    staged = df.select(*keys, *carried, scoring_tokens(text).alias("_toks"), _emphasis_nano(text).alias("emph_nano"))
    t = F.col("_toks")
    # Lower-casing a text's tokens together is several times faster than one by one.
    lowered = F.split(F.lower(F.concat_ws(" ", t)), " ")
    # Review-level facts are computed in their own projections below the
    # generator.  Expressions placed in the same select as a generator are
    # evaluated after it, once per exploded row, which would make each of them
    # quadratic in the text length.
    facts = staged.select("*", lowered.alias("_low")).select(
        *keys,
        *[f"_{c}" for c in carry],
        F.when(t.isNotNull(), F.size(t)).alias("n_tok"),  # size() of null depends on settings
        # Asked for upper-case words only, so the text has one of these already.
        F.exists(t, lambda w: ~is_upper(w)).alias("cap_diff"),
        F.array_position("_low", "but").cast("int").alias("but_at"),
        "emph_nano",
        "_toks",
        "_low",
    )
    # A text without tokens has one empty word here, so every text has a first row.
    # Without "outer", Spark would tokenise every text a second time to leave out empty ones.
    words = facts.select("*", F.posexplode_outer("_low").alias("pos", "low0"))
    exploded = words.select(
        *keys,
        *[F.when(F.col("pos") == 0, F.col(f"_{c}")).alias(c) for c in carry],
        "n_tok",
        "cap_diff",
        "but_at",
        "emph_nano",
        "pos",
        "low0",
        F.get("_toks", F.col("pos")).alias("tok"),
        F.get("_low", F.col("pos") + 1).alias("next"),
        *[F.get("_toks", F.col("pos") - d).alias(f"tok{d}") for d in (1, 2, 3)],
        *[F.get("_low", F.col("pos") - d).alias(f"low{d}") for d in (1, 2, 3)],
    )
    side = _lexicon_side(lexicon, release)
    looked = _lookup(exploded, side, F.col("low0"), "0", release)
    # Keep sentiment-bearing tokens, and position 0 as an anchor so every text reaches the aggregate.
    looked = looked.where(F.col("val0").isNotNull() | (F.col("pos") == 0))
    looked = looked.select(
        *keys,
        *carry,
        "n_tok",
        "emph_nano",
        "but_at",
        "pos",
        "tok",
        "val0",
        "boost0",
        ((F.col("low0") == "kind") & F.coalesce(F.col("next") == "of", F.lit(False))).alias("kind_of"),
        _caps("tok", "low0").alias("caps0"),
        *[_caps(f"tok{d}", f"low{d}").alias(f"caps{d}") for d in (1, 2, 3)],
        *[f"low{d}" for d in (1, 2, 3)],
        *[F.coalesce(F.find_in_set(f"low{d}", F.lit(",".join(RULE_WORDS))), F.lit(0)).alias(f"word{d}") for d in (1, 2, 3)],
    )
    for d in (1, 2, 3):
        looked = _lookup(looked, side, F.col(f"low{d}"), str(d), release)
    return looked


def _caps(tok: str, low: str) -> Column:
    """Whether a token, given with its lower-case form, is upper case in a text that is not so throughout."""
    word = F.col(tok)
    return F.coalesce((word != F.col(low)) & (F.upper(word) == word) & F.col("cap_diff"), F.lit(False))


def _is_word(d: int, *words: str) -> Column:
    """Whether the token ``d`` places back is one of these ``RULE_WORDS``."""
    return F.col(f"word{d}").isin(*(RULE_WORDS.index(w) + 1 for w in words))


def _negated(d: int) -> Column:
    return F.coalesce(F.col(f"neg{d}"), F.lit(False)) | F.col(f"low{d}").contains("n't")


def token_values(rows: DataFrame) -> DataFrame:
    """Add ``v``, the token's final value after the rules, and ``active``, false for tokens that have none (0)."""
    active = F.col("val0").isNotNull() & F.col("boost0").isNull() & ~F.col("kind_of")

    # Step 1: lexicon valence, moved away from zero for an upper-case word in
    # mixed-case text.
    v = F.col("val0")
    out = rows.withColumn(
        "v_base",
        F.when(
            F.col("caps0"),
            F.when(v > 0, v + F.lit(CAPS_INCREMENT)).otherwise(v - F.lit(CAPS_INCREMENT)),
        ).otherwise(v),
    )
    never_so2 = _is_word(2, "never") & _is_word(1, "so", "this")
    never_so3 = (_is_word(3, "never") & _is_word(2, "so", "this")) | _is_word(1, "so", "this")
    hedged = (_is_word(3, "kind", "sort") & _is_word(2, "of")) | (_is_word(2, "kind", "sort") & _is_word(1, "of"))
    prev = "v_base"
    for d in (1, 2, 3):
        cur = F.col(prev)
        ran = F.col(f"low{d}").isNotNull() & F.col(f"val{d}").isNull()
        boost = F.col(f"boost{d}")
        scalar = boost + F.when(F.col(f"caps{d}"), F.lit(CAPS_INCREMENT)).otherwise(F.lit(0.0))
        scalar = F.when(cur < 0, -scalar).otherwise(scalar) * F.lit(DISTANCE_SCALE[d])
        out = out.withColumn(f"v_boost{d}", F.when(ran & boost.isNotNull(), cur + scalar).otherwise(cur))
        b = F.col(f"v_boost{d}")
        if d == 1:
            rule = F.when(_negated(1), b * F.lit(NEGATION_SCALAR)).otherwise(b)
        elif d == 2:
            rule = (
                F.when(never_so2, b * F.lit(NEVER_SO_SCALAR_D2))
                .when(_negated(2), b * F.lit(NEGATION_SCALAR))
                .otherwise(b)
            )
        else:
            ruled = (
                F.when(never_so3, b * F.lit(NEVER_SO_SCALAR_D3))
                .when(_negated(3), b * F.lit(NEGATION_SCALAR))
                .otherwise(b)
            )
            rule = ruled - F.when(hedged, F.lit(HEDGE_DECREMENT)).otherwise(F.lit(0.0))
        out = out.withColumn(f"v_ctx{d}", F.when(ran, rule).otherwise(b))
        prev = f"v_ctx{d}"

    least = _is_word(1, "least") & ~_is_word(2, "at", "very")
    out = out.withColumn("v_least", F.when(least, F.col(prev) * F.lit(NEGATION_SCALAR)).otherwise(F.col(prev)))
    but_at = F.col("but_at") - 1
    contrast = (
        F.when((F.col("but_at") > 0) & (F.col("pos") < but_at), F.lit(BUT_BEFORE))
        .when((F.col("but_at") > 0) & (F.col("pos") > but_at), F.lit(BUT_AFTER))
        .otherwise(F.lit(1.0))
    )
    value = F.when(active, F.col("v_least") * contrast).otherwise(F.lit(0.0))
    return out.withColumn("active", active).withColumn("v", value).withColumn(
        "v_nano", F.floor(F.col("v") * F.lit(float(NANO)) + F.lit(0.5)).cast("bigint")
    )


def score_texts(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    lexicon: DataFrame,
    breakdown: bool = False,
    carry: Sequence[str] = (),
    release: str | None = None,
) -> DataFrame:
    """Score each row's text; one output row per key.

    ``carry`` names columns that travel through the scorer with each text's
    first token row, so the cost does not depend on the text's length.
    ``release`` names a key that is also a column of ``lexicon``: each text is
    then scored with the word list that has its value there.

    Output: keys + carry + ``score`` (compound, four decimals, halves up; 0 for a text
    without tokens, null for null text).  With ``breakdown`` also ``neg``,
    ``neu`` and ``pos`` shares (three decimals).  ``keys`` must be unique.
    """
    vals = token_values(token_rows(df, keys, text_col, lexicon, carry, release))
    pos_mass = F.when(F.col("v_nano") > 0, F.col("v_nano") + F.lit(NANO))
    neg_mass = F.when(F.col("v_nano") < 0, -F.col("v_nano") + F.lit(NANO))
    agg = vals.groupBy(*keys).agg(
        F.max("n_tok").alias("n_tok"),
        F.max("emph_nano").alias("emph_nano"),
        F.sum("v_nano").alias("sum_nano"),
        F.coalesce(F.sum(pos_mass), F.lit(0)).alias("pos_nano"),
        F.coalesce(F.sum(neg_mass), F.lit(0)).alias("neg_nano"),
        F.count_if(F.col("v_nano") > 0).alias("n_pos"),
        F.count_if(F.col("v_nano") < 0).alias("n_neg"),
        *[F.first(c, ignorenulls=True).alias(f"_{c}") for c in carry],
    )
    s = F.col("sum_nano")
    total_nano = (
        F.when(s > 0, s + F.col("emph_nano")).when(s < 0, s - F.col("emph_nano")).otherwise(s)
    )
    total = total_nano.cast("double") / F.lit(float(NANO))
    compound = total / F.sqrt(total * total + F.lit(NORMALIZATION_ALPHA))
    score = F.when(F.col("n_tok").isNull(), F.lit(None).cast("double")).otherwise(
        round_half_up(compound, 4)
    )
    cols = [*keys, *[F.col(f"_{c}").alias(c) for c in carry], score.alias("score")]
    if breakdown:
        p, n = F.col("pos_nano"), F.col("neg_nano")
        p_e = F.when(p > n, p + F.col("emph_nano")).otherwise(p)
        n_e = F.when(n > p, n + F.col("emph_nano")).otherwise(n)
        neu = (F.col("n_tok") - F.col("n_pos") - F.col("n_neg")).cast("bigint") * F.lit(NANO)
        tot = (p_e + n_e + neu).cast("double")

        def share(x: Column) -> Column:
            return (
                F.when(F.col("n_tok").isNull(), F.lit(None).cast("double"))
                .when(F.col("n_tok") == 0, F.lit(0.0))
                .otherwise(round_half_up(x.cast("double") / tot, 3))
            )

        cols += [share(n_e).alias("neg"), share(neu).alias("neu"), share(p_e).alias("pos")]
    return agg.select(*cols)


def explain_texts(df: DataFrame, keys: Sequence[str], text_col: str, lexicon: DataFrame) -> DataFrame:
    """The tokens that make up each text's score: keys, pos, token, its lexicon ``valence`` and its final ``value``."""
    tokens = token_values(token_rows(df, keys, text_col, lexicon)).where(F.col("active") & (F.col("val0") != 0))
    return tokens.select(
        *keys, F.col("pos").cast("int").alias("pos"), F.col("tok").alias("token"), F.col("val0").alias("valence"), F.col("v").alias("value")
    )


def sentiment_class(score: Column) -> Column:
    """Class 0 for scores in (-1, 0.25], 1 for (0.25, 1]; null otherwise."""
    return (
        F.when((score > -1) & (score <= 0.25), F.lit(0))
        .when((score > 0.25) & (score <= 1), F.lit(1))
        .cast("int")
    )


# ------------------------------------------------------------ reference SQL
# The same rules in DuckDB SQL, written the other way round: tokens are
# unnested to rows and their neighbours found with lag/lead windows.  Tests
# compare the Spark job with it.  It scores ``src(k, text)`` into
# ``scores(k, score, neg, neu, pos)`` and needs the ``lex`` CTE of the cleaned
# lexicon (reviewlens.sources.words.CLEAN_LEXICON_SQL).

_SQL_WORD = r"[^\t-\r\x1c-\x1f\x{85}\p{Z}]+"
_SQL_PUNCT = r"^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$"


def _d(x: float) -> str:
    return f"CAST({x!r} AS DOUBLE)"


def _sql_upper(c: str) -> str:
    return f"(upper({c}) = {c} AND lower({c}) <> {c})"


def _sql_negated(d: int) -> str:
    return f"(coalesce(g{d}, false) OR contains(lower(p{d}), 'n''t'))"


def _sql_pass(d: int, prev: str) -> str:
    ran = f"(p{d} IS NOT NULL AND v{d} IS NULL)"
    scalar = f"(b{d} + CASE WHEN {_sql_upper(f'p{d}')} AND cap THEN {_d(CAPS_INCREMENT)} ELSE {_d(0.0)} END)"
    signed = f"(CASE WHEN {prev} < 0 THEN -{scalar} ELSE {scalar} END * {_d(DISTANCE_SCALE[d])})"
    boosted = f"CASE WHEN {ran} AND b{d} IS NOT NULL THEN {prev} + {signed} ELSE {prev} END"
    if d == 1:
        rule = f"CASE WHEN {_sql_negated(1)} THEN bo * {_d(NEGATION_SCALAR)} ELSE bo END"
    elif d == 2:
        rule = (
            f"CASE WHEN lower(p2) = 'never' AND lower(p1) IN ('so', 'this') THEN bo * {_d(NEVER_SO_SCALAR_D2)} "
            f"WHEN {_sql_negated(2)} THEN bo * {_d(NEGATION_SCALAR)} ELSE bo END"
        )
    else:
        never_so = (
            "coalesce((lower(p3) = 'never' AND lower(p2) IN ('so', 'this')) OR lower(p1) IN ('so', 'this'), false)"
        )
        hedge = (
            "coalesce((lower(p3) IN ('kind', 'sort') AND lower(p2) = 'of') "
            "OR (lower(p2) IN ('kind', 'sort') AND lower(p1) = 'of'), false)"
        )
        ruled = (
            f"(CASE WHEN {never_so} THEN bo * {_d(NEVER_SO_SCALAR_D3)} "
            f"WHEN {_sql_negated(3)} THEN bo * {_d(NEGATION_SCALAR)} ELSE bo END)"
        )
        rule = f"CASE WHEN {hedge} THEN {ruled} - {_d(HEDGE_DECREMENT)} ELSE {ruled} END"
    return f"""
pass{d} AS (
  SELECT * EXCLUDE (bo), CASE WHEN {ran} THEN {rule} ELSE bo END AS c{d}
  FROM (SELECT *, {boosted} AS bo FROM {'base' if d == 1 else f'pass{d - 1}'})
)"""


SCORE_TEXTS_SQL = f"""
toks AS (
  SELECT k, text,
         list_transform(
           list_filter(regexp_extract_all(text, '{_SQL_WORD}'), lambda x: length(x) > 1),
           lambda x: CASE WHEN length(regexp_replace(x, '{_SQL_PUNCT}', '', 'g')) >= 2
                     THEN regexp_replace(x, '{_SQL_PUNCT}', '', 'g') ELSE x END) AS t
  FROM src
),
per_text AS (
  SELECT k, len(t) AS n_tok,
         CAST(least(length(text) - length(replace(text, '!', '')), {EXCLAMATION_MAX}) * {int(EXCLAMATION_EACH * NANO)}
              + CASE WHEN length(text) - length(replace(text, '?', '')) > 3 THEN {int(QUESTION_MANY * NANO)}
                     WHEN length(text) - length(replace(text, '?', '')) > 1
                     THEN (length(text) - length(replace(text, '?', ''))) * {int(QUESTION_EACH * NANO)}
                     ELSE 0 END AS BIGINT) AS emph
  FROM toks
),
tok_rows AS (
  SELECT k, unnest(t) AS tok, unnest(range(len(t))) AS pos FROM toks
),
ctx AS (
  SELECT k, pos, tok,
         lag(tok, 1) OVER w AS p1, lag(tok, 2) OVER w AS p2, lag(tok, 3) OVER w AS p3, lead(tok, 1) OVER w AS n1,
         bool_or({_sql_upper('tok')}) OVER (PARTITION BY k) AND NOT bool_and({_sql_upper('tok')}) OVER (PARTITION BY k) AS cap,
         min(CASE WHEN lower(tok) = 'but' THEN pos END) OVER (PARTITION BY k) AS but_pos
  FROM tok_rows
  WINDOW w AS (PARTITION BY k ORDER BY pos)
),
base AS (
  SELECT c.*, l0.valence AS v0, l0.boost AS b0,
         l1.valence AS v1, l1.boost AS b1, l1.is_negator AS g1,
         l2.valence AS v2, l2.boost AS b2, l2.is_negator AS g2,
         l3.valence AS v3, l3.boost AS b3, l3.is_negator AS g3,
         CASE WHEN {_sql_upper('tok')} AND cap
              THEN CASE WHEN l0.valence > 0 THEN l0.valence + {_d(CAPS_INCREMENT)} ELSE l0.valence - {_d(CAPS_INCREMENT)} END
              ELSE l0.valence END AS c0
  FROM ctx c
  LEFT JOIN lex l0 ON l0.term = lower(c.tok)
  LEFT JOIN lex l1 ON l1.term = lower(c.p1)
  LEFT JOIN lex l2 ON l2.term = lower(c.p2)
  LEFT JOIN lex l3 ON l3.term = lower(c.p3)
),
{_sql_pass(1, 'c0')},
{_sql_pass(2, 'c1')},
{_sql_pass(3, 'c2')},
valued AS (
  SELECT k, pos, tok, v0,
         v0 IS NOT NULL AND b0 IS NULL AND NOT coalesce(lower(tok) = 'kind' AND lower(n1) = 'of', false) AS active,
         CASE WHEN active
              THEN (CASE WHEN coalesce(lower(p1) = 'least' AND NOT coalesce(lower(p2) IN ('at', 'very'), false), false)
                         THEN c3 * {_d(NEGATION_SCALAR)} ELSE c3 END)
                   * CASE WHEN but_pos IS NOT NULL AND pos < but_pos THEN {_d(BUT_BEFORE)}
                          WHEN but_pos IS NOT NULL AND pos > but_pos THEN {_d(BUT_AFTER)}
                          ELSE {_d(1.0)} END
              ELSE {_d(0.0)} END AS v
  FROM pass3
),
nano AS (SELECT k, CAST(floor(v * {float(NANO)!r} + 0.5) AS BIGINT) AS vn FROM valued),
sums AS (
  SELECT k, CAST(sum(vn) AS BIGINT) AS s,
         CAST(coalesce(sum(CASE WHEN vn > 0 THEN vn + {NANO} END), 0) AS BIGINT) AS pm,
         CAST(coalesce(sum(CASE WHEN vn < 0 THEN -vn + {NANO} END), 0) AS BIGINT) AS nm,
         count(*) FILTER (WHERE vn <> 0) AS n_nonzero
  FROM nano GROUP BY k
),
totals AS (
  SELECT p.k, p.n_tok, p.emph, coalesce(s.s, 0) AS s, coalesce(s.pm, 0) AS pm, coalesce(s.nm, 0) AS nm,
         coalesce(s.n_nonzero, 0) AS n_nonzero
  FROM per_text p LEFT JOIN sums s USING (k)
),
scores AS (
  SELECT k,
         CASE WHEN n_tok IS NULL THEN NULL
              ELSE floor((x / sqrt(x * x + {_d(NORMALIZATION_ALPHA)})) * {_d(10000.0)} + {_d(0.5)}) / {_d(10000.0)} END AS score,
         CASE WHEN n_tok IS NULL THEN NULL WHEN n_tok = 0 THEN {_d(0.0)}
              ELSE floor(CAST(ne AS DOUBLE) / tot * {_d(1000.0)} + {_d(0.5)}) / {_d(1000.0)} END AS neg,
         CASE WHEN n_tok IS NULL THEN NULL WHEN n_tok = 0 THEN {_d(0.0)}
              ELSE floor(CAST(nu AS DOUBLE) / tot * {_d(1000.0)} + {_d(0.5)}) / {_d(1000.0)} END AS neu,
         CASE WHEN n_tok IS NULL THEN NULL WHEN n_tok = 0 THEN {_d(0.0)}
              ELSE floor(CAST(pe AS DOUBLE) / tot * {_d(1000.0)} + {_d(0.5)}) / {_d(1000.0)} END AS pos
  FROM (
    SELECT *, CAST(pe + ne + nu AS DOUBLE) AS tot
    FROM (
      SELECT *,
             CAST(CASE WHEN s > 0 THEN s + emph WHEN s < 0 THEN s - emph ELSE s END AS DOUBLE) / {float(NANO)!r} AS x,
             CASE WHEN pm > nm THEN pm + emph ELSE pm END AS pe,
             CASE WHEN nm > pm THEN nm + emph ELSE nm END AS ne,
             CAST(n_tok - n_nonzero AS BIGINT) * {NANO} AS nu
      FROM totals
    )
  )
)"""
