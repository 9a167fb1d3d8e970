"""Independent SQL (DuckDB dialect) for the cleaned tables and the nine reports.

Each constant is a complete query over the stored input tables registered as views under their
own names. They restate the semantics independently of the Spark plans and are used by the
tests to check them. Means are rounded in integer units because DuckDB's decimal division
returns doubles.
"""

# Python's 29 white-space characters, as DuckDB character codes.
_WS = "||".join(f"chr({c})" for c in [
    9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197,
    8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288])

_ISO = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?'"


def _strip(col: str) -> str:
    return f"trim({col}, {_WS})"


def _ts(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, {_ISO}) "
            f"THEN try_cast(replace({col}, 'T', ' ') AS TIMESTAMP) END")


def _price_mean(col: str) -> str:
    # Half away from zero on non-negative cents.
    return (f"CAST(((2 * sum(CAST({col} * 100 AS BIGINT)) + count({col})) // (2 * count({col}))) * 0.01 "
            f"AS DECIMAL(10,2))")


def _coord_mean(col: str) -> str:
    return (f"CAST(sign(sum({col})) * ((abs(sum(CAST({col} * 1000000 AS BIGINT))) + 50 * count({col})) "
            f"// (100 * count({col}))) * 0.0001 AS DECIMAL(10,4))")


LIVRES_SQL = f"""
SELECT row_number() OVER (ORDER BY snapshot_file, pos) AS id, titre, prix_gbp, prix_eur, note,
       disponibilite, categorie, date_collecte
FROM (
  SELECT *, row_number() OVER (PARTITION BY titre ORDER BY snapshot_file, pos) AS rn
  FROM (
    SELECT snapshot_file, pos, titre,
           CASE WHEN regexp_full_match({_strip('prix')}, '[0-9]+(\\.[0-9]+)?')
                THEN CAST({_strip('prix')} AS DECIMAL(10,2)) END AS prix_gbp,
           CASE WHEN regexp_full_match({_strip('prix')}, '[0-9]+(\\.[0-9]+)?')
                THEN CAST(round_even(CAST({_strip('prix')} AS DOUBLE) * 1.17 * 100, 0) / 100 AS DECIMAL(10,2))
           END AS prix_eur,
           note, {_strip('disponibilite')} AS disponibilite, categorie, {_ts('date_collecte')} AS date_collecte
    FROM (SELECT DISTINCT ON (snapshot_file, pos) * FROM book_snapshots)
  )
) WHERE rn = 1
"""

CITATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY snapshot_file, pos) AS id, texte, auteur, tags, date_collecte
FROM (
  SELECT *, row_number() OVER (PARTITION BY texte ORDER BY snapshot_file, pos) AS rn
  FROM (
    SELECT snapshot_file, pos, {_strip('texte')} AS texte, {_strip('auteur')} AS auteur, tags,
           {_ts('date_collecte')} AS date_collecte
    FROM (SELECT DISTINCT ON (snapshot_file, pos) * FROM quote_snapshots)
  )
) WHERE rn = 1
"""

_BEST_ANSWER = """
SELECT query, count(*) AS answers,
       arg_max(body, (fetched_at, body)) FILTER (WHERE status = 200) AS body,
       count(*) FILTER (WHERE status = 200) AS ok_rows
FROM geocoder_responses GROUP BY query
"""

GEOCODE_SQL = f"""
SELECT *,
       CASE WHEN answers IS NULL THEN 'no_response'
            WHEN ok_rows = 0 THEN 'failed_status'
            WHEN jb IS NULL THEN 'bad_json'
            WHEN json_extract(jb, '$.features[0]') IS NULL
              OR json_type(json_extract(jb, '$.features[0]')) = 'NULL' THEN 'no_feature'
            WHEN json_extract_string(jb, '$.features[0].geometry.coordinates[0]') IS NULL
              OR json_extract_string(jb, '$.features[0].geometry.coordinates[1]') IS NULL
              OR json_extract_string(jb, '$.features[0].properties.score') IS NULL THEN 'missing_field'
            ELSE 'ok' END AS outcome,
       json_extract_string(jb, '$.features[0].geometry.coordinates[0]') AS lon_text,
       json_extract_string(jb, '$.features[0].geometry.coordinates[1]') AS lat_text,
       json_extract_string(jb, '$.features[0].properties.score') AS score_text
FROM (
  SELECT p.*, coalesce(p.adresse, '') || ' ' || coalesce(p.code_postal, '') AS query_text,
         a.answers, a.ok_rows, CASE WHEN json_valid(a.body) THEN a.body END AS jb
  FROM partner_rows p
  LEFT JOIN ({_BEST_ANSWER}) a ON a.query = coalesce(p.adresse, '') || ' ' || coalesce(p.code_postal, '')
)
"""

GEOCODE_PARTNER_ADDRESSES_SQL = f"""
SELECT source_file, row_no, query_text AS query,
       CASE WHEN outcome = 'ok' THEN CAST(CAST(lon_text AS DECIMAL(38,18)) AS DECIMAL(10,6)) ELSE 0 END
         ::DECIMAL(10,6) AS longitude,
       CASE WHEN outcome = 'ok' THEN CAST(CAST(lat_text AS DECIMAL(38,18)) AS DECIMAL(10,6)) ELSE 0 END
         ::DECIMAL(10,6) AS latitude,
       CASE WHEN outcome = 'ok' THEN CAST(CAST(score_text AS DECIMAL(38,18)) AS DECIMAL(5,2)) ELSE 0 END
         ::DECIMAL(5,2) AS geocodage_score,
       outcome
FROM ({GEOCODE_SQL})
"""

LIBRAIRIES_SQL = f"""
SELECT row_number() OVER (ORDER BY source_file, row_no) AS id,
       {_strip('nom_librairie')} AS nom_librairie, adresse, code_postal, ville, specialite, date_partenariat,
       CASE WHEN outcome = 'ok' THEN CAST(CAST(lon_text AS DECIMAL(38,18)) AS DECIMAL(10,6)) ELSE 0 END
         ::DECIMAL(10,6) AS longitude,
       CASE WHEN outcome = 'ok' THEN CAST(CAST(lat_text AS DECIMAL(38,18)) AS DECIMAL(10,6)) ELSE 0 END
         ::DECIMAL(10,6) AS latitude,
       CASE WHEN outcome = 'ok' THEN CAST(CAST(score_text AS DECIMAL(38,18)) AS DECIMAL(5,2)) ELSE 0 END
         ::DECIMAL(5,2) AS geocodage_score,
       imported_at AS date_import,
       substr(sha256(contact_nom), 1, 16) AS contact_nom_hash,
       substr(sha256(contact_email), 1, 16) AS contact_email_hash,
       substr(sha256(contact_telephone), 1, 16) AS contact_telephone_hash
FROM ({GEOCODE_SQL})
"""


def _with(body: str) -> str:
    return (f"WITH livres AS ({LIVRES_SQL}), citations AS ({CITATIONS_SQL}), "
            f"librairies AS ({LIBRAIRIES_SQL})\n{body}")


CATEGORY_PRICE_STATS_SQL = _with(f"""
SELECT categorie, count(*) AS nombre_livres, {_price_mean('prix_eur')} AS prix_moyen_eur,
       min(prix_eur) AS prix_min_eur, max(prix_eur) AS prix_max_eur
FROM livres GROUP BY categorie ORDER BY nombre_livres DESC, categorie ASC NULLS LAST
""")

CITY_SPECIALTY_CATEGORIES_SQL = _with("""
SELECT s.ville, s.specialite, s.nombre_librairies, b.categorie, s.store_rows * b.books AS nombre_livres_categorie
FROM (SELECT ville, specialite, count(DISTINCT nom_librairie) AS nombre_librairies, count(*) AS store_rows
      FROM librairies WHERE specialite IS NOT NULL GROUP BY ville, specialite) s
CROSS JOIN (SELECT categorie, count(id) AS books FROM livres GROUP BY categorie) b
ORDER BY ville ASC NULLS LAST, nombre_livres_categorie DESC, specialite, categorie
""")

PRICE_RANK_IN_CATEGORY_SQL = _with(f"""
SELECT l.titre, l.categorie, l.prix_eur, l.note,
       CAST(row_number() OVER (PARTITION BY l.categorie ORDER BY l.prix_eur DESC NULLS FIRST, l.id) AS INTEGER)
         AS rang_prix,
       m.mean AS prix_moyen_categorie, CAST(l.prix_eur - m.mean AS DECIMAL(11,2)) AS ecart_moyenne
FROM livres l
JOIN (SELECT categorie, CASE WHEN count(prix_eur) > 0 THEN {_price_mean('prix_eur')} END AS mean
      FROM livres GROUP BY categorie) m ON l.categorie IS NOT DISTINCT FROM m.categorie
ORDER BY l.categorie ASC NULLS LAST, rang_prix
""")

TOP_PRICED_BOOKS_SQL = _with("""
SELECT titre, categorie, prix_eur, note, disponibilite FROM livres WHERE note >= 4
ORDER BY prix_eur DESC NULLS FIRST, id LIMIT 10
""")

BOOKSTORE_CROSS_SOURCE_SQL = _with(f"""
SELECT s.ville, s.nom_librairie, s.specialite, q.authors AS nombre_auteurs_citations,
       b.cats AS nombre_categories_livres, b.mean AS prix_moyen_livres
FROM (SELECT DISTINCT ville, nom_librairie, specialite FROM librairies WHERE ville IS NOT NULL) s,
     (SELECT count(DISTINCT auteur) AS authors FROM citations) q,
     (SELECT count(DISTINCT categorie) AS cats, count(*) AS n,
             CASE WHEN count(prix_eur) > 0 THEN {_price_mean('prix_eur')} END AS mean FROM livres) b
WHERE q.authors > 0 AND b.n > 0
ORDER BY s.ville, nombre_auteurs_citations DESC, s.nom_librairie, s.specialite
""")

AUTHOR_QUOTE_TAGS_SQL = _with("""
SELECT c.auteur, count(*) AS nombre_citations,
       coalesce((SELECT list_sort(list(DISTINCT t.tag)) FROM
                 (SELECT unnest(c2.tags) AS tag FROM citations c2 WHERE c2.auteur IS NOT DISTINCT FROM c.auteur) t
                 WHERE t.tag IS NOT NULL), []) AS tous_les_tags
FROM citations c GROUP BY c.auteur ORDER BY nombre_citations DESC, c.auteur
""")

RATING_DISTRIBUTION_SQL = _with("""
SELECT note, count(*) AS nombre_livres,
       CAST(((2 * count(*) * 10000 + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ())) * 0.01 AS DECIMAL(5,2))
         AS pourcentage
FROM livres GROUP BY note ORDER BY note DESC NULLS FIRST
""")

CITY_GEO_SUMMARY_SQL = _with(f"""
SELECT ville, count(*) AS nombre_librairies, {_coord_mean('latitude')} AS latitude_moyenne,
       {_coord_mean('longitude')} AS longitude_moyenne,
       list_sort(list(specialite), 'ASC', 'NULLS LAST') AS specialites
FROM librairies WHERE latitude <> 0 AND longitude <> 0
GROUP BY ville ORDER BY nombre_librairies DESC, ville
""")

STOCK_BY_CATEGORY_SQL = _with("""
SELECT categorie, count(*) FILTER (WHERE disponibilite = 'In stock') AS en_stock,
       count(*) FILTER (WHERE disponibilite IS NOT NULL AND disponibilite <> 'In stock') AS rupture,
       count(*) AS total
FROM livres GROUP BY categorie ORDER BY total DESC, categorie ASC NULLS LAST
""")

BUILD_LIVRES_SQL = LIVRES_SQL
BUILD_CITATIONS_SQL = CITATIONS_SQL
LOAD_PARTNER_BOOKSTORES_SQL = LIBRAIRIES_SQL
