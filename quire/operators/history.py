"""Analytics over the raw snapshot layer: price and availability histories, run health,
per-run time series, repeats and near-duplicate titles.

Raw tables hold exact copies (rows equal in file and position); every operator counts those
once. Order across runs is (snapshot_file, pos): file names sort oldest run first.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions import is_iso_timestamp, mean_half_up, parse_iso_timestamp, parse_price, strip_text
from quire.functions.text import PLAIN_DECIMAL
from quire.operators.cleaning import type_book_records
from quire.operators.ordering import drop_copies, previous_value
from quire.session import ship_package

ORDER = ("snapshot_file", "pos")
RUN_NAME = r"^[A-Za-z]+_([0-9]{8}_[0-9]{6})\.json$"


def records(raw: DataFrame, *columns: str) -> DataFrame:
    """Raw snapshot rows with exact copies counted once, projected to (file, position, columns).

    Copies are equal in every column, so removing them after the projection is the same as
    before it, and the scan reads only the columns asked for.
    """
    cols = [c for c in raw.columns if c not in ORDER] if not columns else list(columns)
    return drop_copies(raw.select(*ORDER, *cols), ORDER)


def run_time(file_col) -> "F.Column":
    """Run start time from a ``<source>_YYYYMMDD_HHMMSS.json`` name; NULL if it does not parse."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    stamp = F.regexp_extract(c, RUN_NAME, 1)
    return F.when(stamp != "", F.try_to_timestamp(stamp, F.lit("yyyyMMdd_HHmmss")).cast("timestamp_ntz"))


def book_price_history(raw: DataFrame) -> DataFrame:
    """Per title: its first priced record and each later record whose price differs from the
    previous priced record."""
    priced = (records(raw, "titre", "prix").where(F.col("titre").isNotNull())
              .select("titre", *ORDER, parse_price("prix").alias("prix_gbp"))
              .where(F.col("prix_gbp").isNotNull()))
    return (previous_value(priced, ["titre"], list(ORDER), "prix_gbp", "previous_prix_gbp")
            .where(F.col("previous_prix_gbp").isNull() | (F.col("prix_gbp") != F.col("previous_prix_gbp")))
            .select("titre", "snapshot_file", "pos", "prix_gbp", "previous_prix_gbp"))


def latest_book_state(raw: DataFrame) -> DataFrame:
    """Per title (NULL one group): the last record, cleaned, with first/last file and run count."""
    typed = type_book_records(records(raw, "titre", "prix", "note", "disponibilite", "categorie", "date_collecte"))
    values = F.struct("prix_gbp", "prix_eur", "note", "disponibilite", "categorie", "date_collecte")
    agg = typed.groupBy("titre").agg(
        F.max_by(values, F.struct(*ORDER)).alias("_v"),
        F.min("snapshot_file").alias("first_seen_file"),
        F.max("snapshot_file").alias("last_seen_file"),
        F.countDistinct("snapshot_file").alias("runs"))
    return agg.select("titre", *[F.col("_v")[c].alias(c) for c in
                                 ("prix_gbp", "prix_eur", "note", "disponibilite", "categorie", "date_collecte")],
                      "first_seen_file", "last_seen_file", "runs")


def new_titles_per_run(raw: DataFrame) -> DataFrame:
    """Per run: records, distinct titles, and titles seen in no earlier run."""
    rec = records(raw, "titre")
    per_run = rec.groupBy("snapshot_file").agg(F.count(F.lit(1)).alias("records"),
                                               F.countDistinct("titre").alias("titles"))
    first = (rec.where(F.col("titre").isNotNull()).groupBy("titre")
             .agg(F.min("snapshot_file").alias("snapshot_file"))
             .groupBy("snapshot_file").agg(F.count(F.lit(1)).alias("new_titles")))
    return (per_run.join(first, "snapshot_file", "left")
            .select("snapshot_file", "records", "titles",
                    F.coalesce(F.col("new_titles"), F.lit(0)).cast("bigint").alias("new_titles")))


def stock_status(c) -> "F.Column":
    """'in' when the stripped availability starts with 'In stock', 'out' when it is 'Out of stock'."""
    a = strip_text(c)
    return F.when(a.startswith(F.lit("In stock")), F.lit("in")).when(a == F.lit("Out of stock"), F.lit("out"))


def availability_changes(raw: DataFrame) -> DataFrame:
    """Records where a title's stock status differs from its previous status record."""
    st = (records(raw, "titre", "disponibilite").where(F.col("titre").isNotNull())
          .select("titre", *ORDER, stock_status("disponibilite").alias("to_status"))
          .where(F.col("to_status").isNotNull()))
    return (previous_value(st, ["titre"], list(ORDER), "to_status", "from_status")
            .where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
            .select("titre", "snapshot_file", "pos", "from_status", "to_status"))


def category_price_stats_by_run(raw: DataFrame) -> DataFrame:
    """Per (run, category): records, priced records and mean, lowest, highest GBP price."""
    rec = records(raw, "categorie", "prix").select("snapshot_file", "categorie", parse_price("prix").alias("p"))
    return rec.groupBy("snapshot_file", "categorie").agg(
        F.count(F.lit(1)).alias("records"), F.count("p").alias("priced"),
        mean_half_up("p", 2).alias("mean_gbp"), F.min("p").alias("min_gbp"), F.max("p").alias("max_gbp"))


def stock_by_category_by_run(raw: DataFrame) -> DataFrame:
    """Per (run, category): records in stock (exactly 'In stock'), out of stock, and in total."""
    a = strip_text("disponibilite")
    return (records(raw, "categorie", "disponibilite").groupBy("snapshot_file", "categorie")
            .agg(F.count_if(a == F.lit("In stock")).alias("en_stock"),
                 F.count_if(a.isNotNull() & (a != F.lit("In stock"))).alias("rupture"),
                 F.count(F.lit(1)).alias("total")))


def snapshot_run_health(books: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per snapshot file of either source: rows, exact repeats, unreadable and late collection times."""
    def one(raw: DataFrame, source: str) -> DataFrame:
        counts = raw.groupBy("snapshot_file").agg(F.count(F.lit(1)).alias("rows"))
        rec = records(raw, "date_collecte").select("snapshot_file", "date_collecte")
        ts = parse_iso_timestamp("date_collecte")
        run_at = run_time("snapshot_file")
        health = (rec.withColumn("_ts", ts).withColumn("run_at", run_at)
                  .groupBy("snapshot_file", "run_at")
                  .agg(F.count(F.lit(1)).alias("_distinct"),
                       F.count_if(F.col("_ts").isNull()).alias("bad_dates"),
                       F.count_if(F.col("_ts") < F.col("run_at") - F.expr("INTERVAL 1 HOUR")).alias("late_records")))
        return (counts.join(health, "snapshot_file")
                .select(F.lit(source).alias("source"), "snapshot_file", "run_at", "rows",
                        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"), "bad_dates", "late_records"))
    return one(books, "books").unionByName(one(quotes, "quotes"))


def retried_book_records(raw: DataFrame) -> DataFrame:
    """(run, title) pairs collected at two or more positions in the run, with those positions."""
    return (records(raw, "titre").where(F.col("titre").isNotNull())
            .groupBy("snapshot_file", "titre")
            .agg(F.array_sort(F.collect_list("pos")).alias("positions"))
            .where(F.size("positions") >= 2))


_SPACE_RUN = re.compile(r"\s+")


def title_normal_form(title: str | None) -> str | None:
    """NFKC, white-space runs to one space, stripped, case-folded."""
    if title is None:
        return None
    return _SPACE_RUN.sub(" ", unicodedata.normalize("NFKC", title)).strip().casefold()


@F.pandas_udf(T.StringType())
def _normal_form_udf(titles: pd.Series) -> pd.Series:
    return titles.map(title_normal_form)


def near_duplicate_titles(raw: DataFrame) -> DataFrame:
    """Normal forms shared by two or more distinct raw titles, with the variants and their records.

    Unicode normalisation has no built-in Spark function, so a vectorised Python function runs
    over the distinct titles only.
    """
    ship_package(raw.sparkSession)
    rec = records(raw, "titre").where(F.col("titre").isNotNull())
    forms = rec.select("titre").distinct().withColumn("normal_form", _normal_form_udf("titre"))
    groups = (forms.groupBy("normal_form")
              .agg(F.array_sort(F.collect_list("titre")).alias("variants"))
              .where(F.size("variants") >= 2))
    shared = forms.join(groups.select("normal_form"), "normal_form", "left_semi")
    counts = rec.join(shared, "titre").groupBy("normal_form").agg(F.count(F.lit(1)).alias("records"))
    return groups.join(counts, "normal_form").select("normal_form", "variants", "records")


def price_change_summary(raw: DataFrame) -> DataFrame:
    """Per category (of each title's last record): priced titles, changed titles, changes and mean
    relative change in percent."""
    rec = records(raw, "titre", "categorie").where(F.col("titre").isNotNull())
    category = rec.groupBy("titre").agg(F.max_by("categorie", F.struct(*ORDER)).alias("categorie"))
    hist = book_price_history(raw)
    per_title = hist.groupBy("titre").agg(
        F.count_if(F.col("previous_prix_gbp").isNotNull()).alias("_changes"),
        F.count_if(F.col("previous_prix_gbp") == 0).alias("_zero_prev"),
        F.sum(F.when(F.col("previous_prix_gbp").isNotNull() & (F.col("previous_prix_gbp") != 0),
                     (F.col("prix_gbp").cast("double") - F.col("previous_prix_gbp").cast("double")) * 100.0
                     / F.col("previous_prix_gbp").cast("double"))).alias("_pct_sum"))
    joined = per_title.join(category, "titre")
    return (joined.groupBy("categorie").agg(
                F.count(F.lit(1)).alias("titles"),
                F.count_if(F.col("_changes") > 0).alias("changed_titles"),
                F.sum("_changes").cast("bigint").alias("changes"),
                F.sum("_zero_prev").alias("_zero"),
                F.sum("_pct_sum").alias("_pct"))
            .select("categorie", "titles", "changed_titles", "changes",
                    F.when((F.col("changes") > 0) & (F.col("_zero") == 0), F.col("_pct") / F.col("changes"))
                    .cast("double").alias("mean_change_pct")))


def quotes_with_several_authors(raw: DataFrame) -> DataFrame:
    """Stripped quote texts found under two or more stripped authors, and the author kept by
    first-occurrence deduplication."""
    rows = raw.select(*ORDER, strip_text("texte").alias("texte"), strip_text("auteur").alias("auteur"))
    authors = (rows.where(F.col("texte").isNotNull() & F.col("auteur").isNotNull())
               .select("texte", "auteur").distinct()
               .groupBy("texte").agg(F.array_sort(F.collect_list("auteur")).alias("authors"))
               .where(F.size("authors") >= 2))
    kept = (rows.where(F.col("texte").isNotNull()).groupBy("texte")
            .agg(F.min_by(F.struct("auteur"), F.struct(*ORDER))["auteur"].alias("kept_author")))
    return authors.join(kept, "texte").select("texte", "authors", "kept_author")


def validate_book_records(raw: DataFrame) -> DataFrame:
    """One row per (record, failed check) for length limits and value formats."""
    checks = [
        ("titre_too_long", F.length("titre") > 500),
        ("prix_too_long", F.length("prix") > 50),
        ("disponibilite_too_long", F.length("disponibilite") > 100),
        ("categorie_too_long", F.length("categorie") > 100),
        ("prix_not_numeric", F.col("prix").isNotNull() & ~strip_text("prix").rlike(PLAIN_DECIMAL)),
        ("date_unparseable", F.col("date_collecte").isNotNull() & ~F.coalesce(is_iso_timestamp("date_collecte"),
                                                                              F.lit(False))),
    ]
    rec = records(raw, "titre", "prix", "disponibilite", "categorie", "date_collecte")
    return _failed_checks(rec, ["snapshot_file", "pos"], checks)


def _failed_checks(df: DataFrame, ids, checks) -> DataFrame:
    reasons = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
                       lambda x: x.isNotNull())
    return df.select(*ids, F.explode(reasons).alias("reason"))


def validate_partner_rows(partners: DataFrame) -> DataFrame:
    """One row per (partner row, failed check) for the bookstore table's limits and postal format."""
    checks = [
        ("nom_librairie_too_long", F.length(strip_text("nom_librairie")) > 200),
        ("adresse_too_long", F.length("adresse") > 300),
        ("code_postal_too_long", F.length("code_postal") > 10),
        ("ville_too_long", F.length("ville") > 100),
        ("specialite_too_long", F.length("specialite") > 100),
        ("code_postal_not_five_digits", F.col("code_postal").isNotNull() & ~F.col("code_postal").rlike(r"^[0-9]{5}\z")),
    ]
    return _failed_checks(partners.dropDuplicates(["source_file", "row_no"]), ["source_file", "row_no"], checks)


def title_category_conflicts(raw: DataFrame) -> DataFrame:
    """Titles whose records carry two or more different non-NULL categories.

    Per title: the categories (most frequent first, ties by name), their record counts, the
    share of records holding the most frequent one, and the number of records with no category.
    These are the titles for which a category cannot be filled from the title's other records
    without a vote.
    """
    rec = records(raw, "titre", "categorie").where(F.col("titre").isNotNull())
    per_cat = rec.groupBy("titre", "categorie").agg(F.count(F.lit(1)).alias("n"))
    summary = per_cat.groupBy("titre").agg(
        F.sort_array(F.collect_list(F.when(F.col("categorie").isNotNull(),
                                           F.struct((-F.col("n")).alias("_neg"), "categorie", "n"))))
        .alias("_cats"),
        F.sum(F.when(F.col("categorie").isNull(), F.col("n")).otherwise(0)).alias("uncategorised"),
        F.sum(F.when(F.col("categorie").isNotNull(), F.col("n")).otherwise(0)).alias("_categorised"))
    return (summary.where(F.size("_cats") >= 2)
            .select("titre",
                    F.transform("_cats", lambda c: c["categorie"]).alias("categories"),
                    F.transform("_cats", lambda c: c["n"]).alias("records"),
                    F.round(F.col("_cats")[0]["n"] / F.col("_categorised"), 4).alias("top_share"),
                    F.col("uncategorised").cast("bigint").alias("uncategorised")))


def price_outliers(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Raw book records whose GBP price lies outside [Q1 - 1.5 IQR, Q3 + 1.5 IQR] of their
    (run, category) group.

    Quartiles come from ``percentile_approx`` (a mergeable summary; exact when a group has fewer
    prices than ``accuracy``), so no group's prices are gathered in one place. Records join back
    to the small per-group table.
    """
    rec = (records(raw, "titre", "categorie", "prix")
           .select("snapshot_file", "pos", "titre", "categorie", parse_price("prix").alias("prix_gbp"))
           .where(F.col("prix_gbp").isNotNull()))
    q = F.percentile_approx(F.col("prix_gbp").cast("double"), [0.25, 0.75], accuracy)
    bounds = (rec.groupBy("snapshot_file", "categorie").agg(q.alias("_q"))
              .select(F.col("snapshot_file").alias("_f"), F.col("categorie").alias("_c"),
                      F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")))
    joined = rec.join(bounds, (rec["snapshot_file"] == bounds["_f"]) & rec["categorie"].eqNullSafe(bounds["_c"]))
    iqr = F.col("q3") - F.col("q1")
    p = F.col("prix_gbp").cast("double")
    return (joined.where((p < F.col("q1") - 1.5 * iqr) | (p > F.col("q3") + 1.5 * iqr))
            .select("snapshot_file", "pos", "titre", "categorie", "prix_gbp", "q1", "q3"))


def quote_text_variants(raw_quotes: DataFrame) -> DataFrame:
    """Quote texts that differ only by quotation marks, punctuation, spacing or case.

    The key drops every Unicode punctuation character (quotation marks included), turns runs of
    white space into one space, trims and lower-cases; built-in expressions only. One row per key
    shared by two or more distinct stripped texts: the variants sorted by code point and the
    number of distinct records (file, position) holding one of them.
    """
    rec = records(raw_quotes, "texte").select("snapshot_file", "pos", strip_text("texte").alias("texte"))
    rec = rec.where(F.col("texte").isNotNull())
    key = F.lower(F.trim(F.regexp_replace(F.regexp_replace("texte", r"\p{P}+", ""), r"[\s\p{Z}]+", " ")))
    texts = rec.select("texte").distinct().withColumn("variant_key", key)
    groups = (texts.groupBy("variant_key").agg(F.array_sort(F.collect_list("texte")).alias("variants"))
              .where(F.size("variants") >= 2))
    counts = (rec.join(texts.join(groups.select("variant_key"), "variant_key", "left_semi"), "texte")
              .groupBy("variant_key").agg(F.count(F.lit(1)).alias("records")))
    return groups.join(counts, "variant_key").select("variant_key", "variants", "records")
