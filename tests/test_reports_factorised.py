"""Reports defined on cross products equal their literal form on small tables, with NULLs,
repeated rows and empty sides."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from quire.plans import reports
from quire.schemas import CITATIONS, LIBRAIRIES, LIVRES


def _livres(spark, rng, n):
    rows = [(i + 1, f"t{i}", None, None if rng.random() < 0.2 else Decimal(rng.randint(100, 9999)) / 100,
             rng.choice([None, 0, 4, 5]), rng.choice([None, "In stock", "Out of stock"]),
             rng.choice([None, "A", "B"]), None) for i in range(n)]
    return spark.createDataFrame(rows, LIVRES)


def _stores(spark, rng, n):
    rows = [(i + 1, rng.choice([None, " S1", "S2"]), "a", "01000", rng.choice([None, "C1", "C2"]),
             rng.choice([None, "x", "y"]), None, Decimal("1.000000"), Decimal("45.000000"), Decimal("0.50"), None,
             None, None, None) for i in range(n)]
    return spark.createDataFrame(rows, LIBRAIRIES)


def _quotes(spark, rng, n):
    rows = [(i + 1, f"q{i}", rng.choice([None, "au1", "au2"]), ["t"], None) for i in range(n)]
    return spark.createDataFrame(rows, CITATIONS)


def test_q2_and_q5_equal_literal_cross_joins(spark):
    rng = random.Random(7)
    for trial in range(6):
        livres = _livres(spark, rng, rng.choice([0, 1, 5]))
        stores = _stores(spark, rng, rng.choice([0, 2, 6]))
        quotes = _quotes(spark, rng, rng.choice([0, 3]))
        got2 = sorted(tuple(r) for r in reports.city_specialty_categories(stores, livres).collect())
        lit2 = (stores.alias("l").crossJoin(livres.alias("b")).where(F.col("l.specialite").isNotNull())
                .groupBy("l.ville", "l.specialite", "b.categorie")
                .agg(F.countDistinct("l.nom_librairie").alias("n"), F.count("b.id").alias("c"))
                .select("ville", "specialite", "n", "categorie", "c"))
        assert got2 == sorted(tuple(r) for r in lit2.collect()), trial
        got5 = sorted(tuple(r) for r in reports.bookstore_cross_source(stores, quotes, livres).collect())
        prod = (stores.alias("l").crossJoin(quotes.alias("c")).crossJoin(livres.alias("b"))
                .where(F.col("l.ville").isNotNull())
                .groupBy("l.ville", "l.nom_librairie", "l.specialite")
                .agg(F.countDistinct("c.auteur").alias("a"), F.countDistinct("b.categorie").alias("k"),
                     F.round(F.sum("b.prix_eur") / F.count("b.prix_eur"), 2).cast("decimal(10,2)").alias("m"))
                .where(F.col("a") > 0))
        assert got5 == sorted(tuple(r) for r in prod.collect()), trial


def test_report_edge_vectors(spark):
    livres = spark.createDataFrame(
        [(1, "a", None, Decimal("10.00"), 5, "In stock", "X", None),
         (2, "b", None, None, 5, "In stock (3 available)", "X", None),
         (3, "c", None, Decimal("12.00"), 4, None, "X", None)], LIVRES)
    top = reports.top_priced_books(livres).collect()
    assert top[0].titre == "b"
    stock = reports.stock_by_category(livres).collect()[0]
    assert (stock.en_stock, stock.rupture, stock.total) == (1, 1, 3)
    quotes = spark.createDataFrame([(1, "q1", "au", ["a", "b"], None), (2, "q2", "au", ["b"], None),
                                    (3, "q3", "au", [], None), (4, "q4", "solo", None, None)], CITATIONS)
    tags = {r.auteur: (r.nombre_citations, r.tous_les_tags) for r in reports.author_quote_tags(quotes).collect()}
    assert tags == {"au": (3, ["a", "b"]), "solo": (1, [])}
    stores = spark.createDataFrame(
        [(i, "s", "a", "1", "V", spec, None, Decimal(lon), Decimal("45.000000"), Decimal("0.5"), None, None, None,
          None) for i, spec, lon in [(1, "x", "1.000000"), (2, "x", "2.000000"), (3, None, "3.000000"),
                                     (4, "y", "0.000000")]], LIBRAIRIES)
    row = reports.city_geo_summary(stores).collect()[0]
    assert (row.nombre_librairies, row.specialites) == (3, ["x", "x", None])
