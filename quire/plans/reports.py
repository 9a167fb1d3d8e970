"""The nine numbered analytical reports over ``livres``, ``citations`` and ``librairies``.

Each report is a function of DataFrames returning a DataFrame in its stated order. NULL order
is stated in every sort (a descending sort puts NULL first, as the original SQL dialect does).
Two reports are defined on cross products of whole tables; they are computed from aggregates of
each side instead, which gives the same rows without ever materialising the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import mean_half_up
from quire.operators.ordering import sequence_numbers


def order_report(df: DataFrame, keys) -> DataFrame:
    """Sort by ``keys`` = [(column, 'asc' | 'desc')], NULL sorting as the largest value."""
    cols = [F.col(c).asc_nulls_last() if d == "asc" else F.col(c).desc_nulls_first() for c, d in keys]
    return df.orderBy(*cols)


def filter_min_rating(livres: DataFrame, minimum: int = 4) -> DataFrame:
    """Books rated at least ``minimum``; a NULL rating fails."""
    return livres.where(F.col("note") >= F.lit(minimum))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def filter_geocoded(librairies: DataFrame) -> DataFrame:
    """Stores whose latitude and longitude are both non-zero; NULL fails."""
    return librairies.where((F.col("latitude") != 0) & (F.col("longitude") != 0))


def category_price_stats(livres: DataFrame) -> DataFrame:
    """Report 1: books per category with mean, lowest and highest euro price."""
    return (livres.groupBy("categorie")
            .agg(F.count(F.lit(1)).alias("nombre_livres"),
                 mean_half_up("prix_eur", 2).alias("prix_moyen_eur"),
                 F.min("prix_eur").alias("prix_min_eur"),
                 F.max("prix_eur").alias("prix_max_eur"))
            .orderBy(F.col("nombre_livres").desc(), F.col("categorie").asc_nulls_last()))


def city_specialty_categories(librairies: DataFrame, livres: DataFrame) -> DataFrame:
    """Report 2: stores per (city, speciality) crossed with each book category.

    Every (store row, book) pair counts once, so the book count of a category is multiplied by
    the number of store rows in the group. Both sides are aggregated first; only the two small
    aggregates are combined.
    """
    stores = (filter_not_null(librairies, "specialite")
              .groupBy("ville", "specialite")
              .agg(F.countDistinct("nom_librairie").alias("nombre_librairies"),
                   F.count(F.lit(1)).alias("_store_rows")))
    books = livres.groupBy("categorie").agg(F.count(F.lit(1)).alias("_books"))
    return (stores.crossJoin(books)
            .select("ville", "specialite", "nombre_librairies", "categorie",
                    (F.col("_store_rows") * F.col("_books")).alias("nombre_livres_categorie"))
            .orderBy(F.col("ville").asc_nulls_last(), F.col("nombre_livres_categorie").desc(),
                     F.col("specialite").asc_nulls_last(), F.col("categorie").asc_nulls_last()))


def price_rank_in_category(livres: DataFrame) -> DataFrame:
    """Report 3: each book's price rank in its category, the category mean and the deviation.

    Rank 1 is the highest price with NULL prices ahead of it, ties by id. The deviation subtracts
    the already rounded mean. Ranks come from range-partitioned sequence numbers, so a category
    holding most books is still numbered by many tasks.
    """
    means = livres.groupBy("categorie").agg(mean_half_up("prix_eur", 2).alias("prix_moyen_categorie"))
    ranked = sequence_numbers(
        livres.select("id", "titre", "categorie", "prix_eur", "note"),
        [F.col("prix_eur").desc_nulls_first(), F.col("id").asc()],
        partition_by=["categorie"], out="rang_prix")
    joined = ranked.join(means, ranked["categorie"].eqNullSafe(means["categorie"]), "left")
    return (joined.select(
                ranked["titre"], ranked["categorie"], ranked["prix_eur"], ranked["note"],
                ranked["rang_prix"].cast("int").alias("rang_prix"),
                means["prix_moyen_categorie"],
                (ranked["prix_eur"] - means["prix_moyen_categorie"]).cast("decimal(11,2)").alias("ecart_moyenne"))
            .orderBy(F.col("categorie").asc_nulls_last(), F.col("rang_prix").asc()))


def top_priced_books(livres: DataFrame, minimum: int = 4, k: int = 10) -> DataFrame:
    """Report 4: the k most expensive books rated at least ``minimum``; NULL prices first, ties by id."""
    return (filter_min_rating(livres, minimum)
            .orderBy(F.col("prix_eur").desc_nulls_first(), F.col("id").asc())
            .limit(k)
            .select("titre", "categorie", "prix_eur", "note", "disponibilite"))


def bookstore_cross_source(librairies: DataFrame, citations: DataFrame, livres: DataFrame) -> DataFrame:
    """Report 5: each distinct store with a city, with global author, category and price figures.

    Repeating rows changes neither a distinct count nor a mean, so the three-way product is
    replaced by the distinct stores next to two one-row aggregates. An empty book table or no
    non-NULL author yields no rows, as the product would.
    """
    stores = filter_not_null(librairies, "ville").select("ville", "nom_librairie", "specialite").distinct()
    quotes = citations.agg(F.countDistinct("auteur").alias("nombre_auteurs_citations"))
    books = livres.agg(F.countDistinct("categorie").alias("nombre_categories_livres"),
                       mean_half_up("prix_eur", 2).alias("prix_moyen_livres"),
                       F.count(F.lit(1)).alias("_books"))
    return (stores.crossJoin(F.broadcast(quotes)).crossJoin(F.broadcast(books))
            .where((F.col("nombre_auteurs_citations") > 0) & (F.col("_books") > 0))
            .select("ville", "nom_librairie", "specialite", "nombre_auteurs_citations",
                    "nombre_categories_livres", "prix_moyen_livres")
            .orderBy(F.col("ville").asc_nulls_last(), F.col("nombre_auteurs_citations").desc(),
                     F.col("nom_librairie").asc_nulls_last(), F.col("specialite").asc_nulls_last()))


def author_quote_tags(citations: DataFrame) -> DataFrame:
    """Report 6: quotes per author and the sorted set of all their tags ([] when none).

    Quotes are counted once each; tags are reduced to distinct (author, tag) pairs before any
    list is built, so a prolific author's list is bounded by distinct tags, not quotes.
    """
    counts = citations.groupBy("auteur").agg(F.count(F.lit(1)).alias("nombre_citations"))
    pairs = (citations.select("auteur", F.explode("tags").alias("tag"))
             .where(F.col("tag").isNotNull())
             .distinct())
    tag_sets = pairs.groupBy("auteur").agg(F.array_sort(F.collect_list("tag")).alias("tous_les_tags"))
    joined = counts.join(tag_sets, counts["auteur"].eqNullSafe(tag_sets["auteur"]), "left")
    return (joined.select(counts["auteur"], counts["nombre_citations"],
                          F.coalesce(tag_sets["tous_les_tags"], F.array().cast("array<string>")).alias("tous_les_tags"))
            .orderBy(F.col("nombre_citations").desc(), F.col("auteur").asc_nulls_last()))


def rating_distribution(livres: DataFrame) -> DataFrame:
    """Report 7: books and percentage of all books per rating (0 and NULL are groups)."""
    counts = livres.groupBy("note").agg(F.count(F.lit(1)).alias("nombre_livres"))
    total = F.sum("nombre_livres").over(Window.partitionBy())
    pct = F.round(F.col("nombre_livres").cast("decimal(20,0)") * 100 / total, 2).cast("decimal(5,2)")
    return (counts.select("note", "nombre_livres", pct.alias("pourcentage"))
            .orderBy(F.col("note").desc_nulls_first()))


def city_geo_summary(librairies: DataFrame) -> DataFrame:
    """Report 8: geocoded stores per city, mean coordinates and their specialities.

    The list keeps duplicates and NULLs, sorted with NULLs last. It is built from
    (city, speciality) counts, so no task gathers one entry per store before expanding.
    """
    geo = filter_geocoded(librairies)
    summary = geo.groupBy("ville").agg(
        F.count(F.lit(1)).alias("nombre_librairies"),
        mean_half_up("latitude", 4).alias("latitude_moyenne"),
        mean_half_up("longitude", 4).alias("longitude_moyenne"))
    spec_counts = geo.groupBy("ville", "specialite").agg(F.count(F.lit(1)).alias("_n"))
    lists = spec_counts.groupBy("ville").agg(
        F.collect_list(F.struct("specialite", "_n")).alias("_specs"))
    expanded = F.array_sort(F.flatten(F.transform(
        "_specs", lambda s: F.array_repeat(s["specialite"], s["_n"].cast("int")))))
    lists = lists.select("ville", expanded.alias("specialites"))
    joined = summary.join(lists, summary["ville"].eqNullSafe(lists["ville"]), "inner")
    return (joined.select(summary["ville"], "nombre_librairies", "latitude_moyenne", "longitude_moyenne",
                          "specialites")
            .orderBy(F.col("nombre_librairies").desc(), F.col("ville").asc_nulls_last()))


def stock_by_category(livres: DataFrame) -> DataFrame:
    """Report 9: books in stock (exactly 'In stock'), out of stock, and in total per category."""
    d = F.col("disponibilite")
    return (livres.groupBy("categorie")
            .agg(F.count_if(d == F.lit("In stock")).alias("en_stock"),
                 F.count_if(d.isNotNull() & (d != F.lit("In stock"))).alias("rupture"),
                 F.count(F.lit(1)).alias("total"))
            .orderBy(F.col("total").desc(), F.col("categorie").asc_nulls_last()))


# Report numbers, functions and titles, in the order of the original analysis script.
REPORTS = (
    (1, "category_price_stats", "Books per category with mean, lowest and highest euro price"),
    (2, "city_specialty_categories", "Stores per city and speciality crossed with book categories"),
    (3, "price_rank_in_category", "Price rank of each book in its category with deviation from the mean"),
    (4, "top_priced_books", "Ten most expensive books rated four stars or more"),
    (5, "bookstore_cross_source", "Stores with a city beside global author, category and price figures"),
    (6, "author_quote_tags", "Quotes per author with all their tags"),
    (7, "rating_distribution", "Books and percentage per star rating"),
    (8, "city_geo_summary", "Geocoded stores per city with mean coordinates and specialities"),
    (9, "stock_by_category", "Books in stock, out of stock and in total per category"),
)


def build_report(number: int, livres: DataFrame, citations: DataFrame, librairies: DataFrame) -> DataFrame:
    """The DataFrame of report ``number`` over the three cleaned tables."""
    if number == 1:
        return category_price_stats(livres)
    if number == 2:
        return city_specialty_categories(librairies, livres)
    if number == 3:
        return price_rank_in_category(livres)
    if number == 4:
        return top_priced_books(livres)
    if number == 5:
        return bookstore_cross_source(librairies, citations, livres)
    if number == 6:
        return author_quote_tags(citations)
    if number == 7:
        return rating_distribution(livres)
    if number == 8:
        return city_geo_summary(librairies)
    if number == 9:
        return stock_by_category(livres)
    raise ValueError(f"no report number {number}")
