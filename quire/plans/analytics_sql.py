"""Independent SQL (DuckDB dialect) for the snapshot, partner, privacy and image analytics.

Complete queries over the stored input tables registered as views under their own names; the
tests compare the Spark jobs with them.
"""

from quire.plans.reports_sql import GEOCODE_PARTNER_ADDRESSES_SQL, LIBRAIRIES_SQL, LIVRES_SQL, _WS, _ISO, _price_mean

_REC = "(SELECT DISTINCT ON (snapshot_file, pos) * FROM book_snapshots)"
_QREC = "(SELECT DISTINCT ON (snapshot_file, pos) * FROM quote_snapshots)"
_P = (f"CASE WHEN regexp_full_match(trim(prix, {_WS}), '[0-9]+(\\.[0-9]+)?') "
      f"THEN CAST(trim(prix, {_WS}) AS DECIMAL(10,2)) END")
_TS = (f"CASE WHEN regexp_full_match(date_collecte, {_ISO}) "
       f"THEN try_cast(replace(date_collecte, 'T', ' ') AS TIMESTAMP) END")
_RUN = ("CASE WHEN regexp_full_match(snapshot_file, '[A-Za-z]+_[0-9]{8}_[0-9]{6}\\.json') "
        "THEN try_strptime(regexp_extract(snapshot_file, '([0-9]{8}_[0-9]{6})', 1), '%Y%m%d_%H%M%S') END")

BOOK_PRICE_HISTORY_SQL = f"""
SELECT titre, snapshot_file, pos, p AS prix_gbp, prev AS previous_prix_gbp FROM (
  SELECT *, lag(p) OVER (PARTITION BY titre ORDER BY snapshot_file, pos) AS prev FROM (
    SELECT titre, snapshot_file, pos, {_P} AS p FROM {_REC} WHERE titre IS NOT NULL) WHERE p IS NOT NULL)
WHERE prev IS NULL OR p <> prev
"""

LATEST_BOOK_STATE_SQL = f"""
SELECT titre, v.p AS prix_gbp, v.e AS prix_eur, v.note AS note, v.d AS disponibilite, v.c AS categorie,
       v.ts AS date_collecte, first_seen_file, last_seen_file, runs FROM (
  SELECT titre,
         arg_max({{'p': {_P},
                  'e': CASE WHEN regexp_full_match(trim(prix, {_WS}), '[0-9]+(\\.[0-9]+)?')
                       THEN CAST(round_even(CAST(trim(prix, {_WS}) AS DOUBLE) * 1.17 * 100, 0) / 100 AS DECIMAL(10,2)) END,
                  'note': note, 'd': trim(disponibilite, {_WS}), 'c': categorie, 'ts': {_TS}}},
                 (snapshot_file, pos)) AS v,
         min(snapshot_file) AS first_seen_file, max(snapshot_file) AS last_seen_file,
         count(DISTINCT snapshot_file) AS runs
  FROM {_REC} GROUP BY titre)
"""

NEW_TITLES_PER_RUN_SQL = f"""
SELECT r.snapshot_file, count(*) AS records, count(DISTINCT r.titre) AS titles,
       count(DISTINCT r.titre) FILTER (WHERE f.first_file = r.snapshot_file) AS new_titles
FROM {_REC} r LEFT JOIN (SELECT titre, min(snapshot_file) AS first_file FROM book_snapshots
                         WHERE titre IS NOT NULL GROUP BY titre) f ON f.titre = r.titre
GROUP BY r.snapshot_file
"""

AVAILABILITY_CHANGES_SQL = f"""
SELECT titre, snapshot_file, pos, prev AS from_status, st AS to_status FROM (
  SELECT *, lag(st) OVER (PARTITION BY titre ORDER BY snapshot_file, pos) AS prev FROM (
    SELECT titre, snapshot_file, pos,
           CASE WHEN starts_with(trim(disponibilite, {_WS}), 'In stock') THEN 'in'
                WHEN trim(disponibilite, {_WS}) = 'Out of stock' THEN 'out' END AS st
    FROM {_REC} WHERE titre IS NOT NULL) WHERE st IS NOT NULL)
WHERE prev IS NOT NULL AND prev <> st
"""

CATEGORY_PRICE_STATS_BY_RUN_SQL = f"""
SELECT snapshot_file, categorie, count(*) AS records, count(p) AS priced,
       CASE WHEN count(p) > 0 THEN {_price_mean('p')} END AS mean_gbp, min(p) AS min_gbp, max(p) AS max_gbp
FROM (SELECT snapshot_file, categorie, {_P} AS p FROM {_REC}) GROUP BY snapshot_file, categorie
"""

STOCK_BY_CATEGORY_BY_RUN_SQL = f"""
SELECT snapshot_file, categorie, count(*) FILTER (WHERE a = 'In stock') AS en_stock,
       count(*) FILTER (WHERE a IS NOT NULL AND a <> 'In stock') AS rupture, count(*) AS total
FROM (SELECT snapshot_file, categorie, trim(disponibilite, {_WS}) AS a FROM {_REC}) GROUP BY snapshot_file, categorie
"""


def _health(table: str, source: str) -> str:
    return f"""
SELECT '{source}' AS source, t.snapshot_file, {_RUN.replace('snapshot_file', 't.snapshot_file')} AS run_at,
       t.rows, t.rows - d.n AS repeated_rows, d.bad AS bad_dates, d.late AS late_records
FROM (SELECT snapshot_file, count(*) AS rows FROM {table} GROUP BY snapshot_file) t
JOIN (SELECT snapshot_file, count(*) AS n, count(*) FILTER (WHERE ts IS NULL) AS bad,
             count(*) FILTER (WHERE ts < run_at - INTERVAL 1 HOUR) AS late
      FROM (SELECT snapshot_file, {_TS} AS ts, {_RUN} AS run_at
            FROM (SELECT DISTINCT ON (snapshot_file, pos) * FROM {table}))
      GROUP BY snapshot_file) d ON d.snapshot_file = t.snapshot_file
"""


SNAPSHOT_RUN_HEALTH_SQL = _health("book_snapshots", "books") + " UNION ALL " + _health("quote_snapshots", "quotes")

RETRIED_BOOK_RECORDS_SQL = f"""
SELECT snapshot_file, titre, list_sort(list(pos)) AS positions FROM {_REC}
WHERE titre IS NOT NULL GROUP BY snapshot_file, titre HAVING count(*) >= 2
"""

def _with_citations(body: str) -> str:
    from quire.plans.reports_sql import CITATIONS_SQL
    return f"WITH citations AS ({CITATIONS_SQL})\n{body}"


TAG_FREQUENCY_SQL = _with_citations("""
SELECT tag, count(*) AS quotes, count(DISTINCT auteur) AS authors
FROM (SELECT DISTINCT id, auteur, unnest(tags) AS tag FROM citations) WHERE tag IS NOT NULL GROUP BY tag
""")

TAG_COOCCURRENCE_SQL = _with_citations("""
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS quotes
FROM (SELECT DISTINCT id, unnest(tags) AS tag FROM citations) a
JOIN (SELECT DISTINCT id, unnest(tags) AS tag FROM citations) b ON a.id = b.id AND a.tag < b.tag
WHERE a.tag IS NOT NULL AND b.tag IS NOT NULL GROUP BY a.tag, b.tag
""")

QUOTES_WITH_SEVERAL_AUTHORS_SQL = f"""
WITH r AS (SELECT snapshot_file, pos, trim(texte, {_WS}) AS texte, trim(auteur, {_WS}) AS auteur FROM quote_snapshots)
SELECT a.texte, a.authors, k.kept_author FROM
  (SELECT texte, list_sort(list(DISTINCT auteur)) AS authors FROM r
   WHERE texte IS NOT NULL AND auteur IS NOT NULL GROUP BY texte HAVING count(DISTINCT auteur) >= 2) a
JOIN (SELECT texte, arg_min(auteur, (snapshot_file, pos)) AS kept_author FROM r
      WHERE texte IS NOT NULL GROUP BY texte) k ON k.texte = a.texte
"""

VALIDATE_BOOK_RECORDS_SQL = f"""
SELECT snapshot_file, pos, reason FROM (
  SELECT snapshot_file, pos, unnest([
    CASE WHEN length(titre) > 500 THEN 'titre_too_long' END,
    CASE WHEN length(prix) > 50 THEN 'prix_too_long' END,
    CASE WHEN length(disponibilite) > 100 THEN 'disponibilite_too_long' END,
    CASE WHEN length(categorie) > 100 THEN 'categorie_too_long' END,
    CASE WHEN prix IS NOT NULL AND NOT regexp_full_match(trim(prix, {_WS}), '[0-9]+(\\.[0-9]+)?')
         THEN 'prix_not_numeric' END,
    CASE WHEN date_collecte IS NOT NULL AND ({_TS}) IS NULL THEN 'date_unparseable' END]) AS reason
  FROM {_REC}) WHERE reason IS NOT NULL
"""

VALIDATE_PARTNER_ROWS_SQL = f"""
SELECT source_file, row_no, reason FROM (
  SELECT source_file, row_no, unnest([
    CASE WHEN length(trim(nom_librairie, {_WS})) > 200 THEN 'nom_librairie_too_long' END,
    CASE WHEN length(adresse) > 300 THEN 'adresse_too_long' END,
    CASE WHEN length(code_postal) > 10 THEN 'code_postal_too_long' END,
    CASE WHEN length(ville) > 100 THEN 'ville_too_long' END,
    CASE WHEN length(specialite) > 100 THEN 'specialite_too_long' END,
    CASE WHEN code_postal IS NOT NULL AND NOT regexp_full_match(code_postal, '[0-9]{{5}}')
         THEN 'code_postal_not_five_digits' END]) AS reason
  FROM (SELECT DISTINCT ON (source_file, row_no) * FROM partner_rows)) WHERE reason IS NOT NULL
"""

IMAGE_FETCH_OUTCOMES_SQL = """
SELECT url, count(*) AS fetches, count(*) FILTER (WHERE status = 200) AS ok,
       arg_max(status, (fetched_at, status)) AS last_status,
       octet_length((arg_max({'c': content}, (fetched_at, content)) FILTER (WHERE status = 200)).c) AS last_ok_bytes
FROM image_fetches GROUP BY url
"""

BOOKS_MISSING_IMAGES_SQL = f"""
SELECT u.url, u.records, coalesce(f.fetches, 0) AS fetches, f.last_status
FROM (SELECT image_urls[1] AS url, count(*) AS records FROM {_REC} WHERE len(image_urls) > 0 GROUP BY 1) u
LEFT JOIN (SELECT url, count(*) AS fetches, arg_max(status, (fetched_at, status)) AS last_status
           FROM image_fetches GROUP BY url) f ON f.url = u.url
WHERE u.url NOT IN (SELECT url FROM image_fetches WHERE status = 200)
"""

STORE_BOOK_IMAGES_SQL = f"""
WITH img AS (SELECT * FROM (SELECT url, (arg_max({{'c': content}}, (fetched_at, content))).c AS content
                            FROM image_fetches WHERE status = 200 GROUP BY url) WHERE content IS NOT NULL),
     rec AS (SELECT snapshot_file, pos, image_urls[1] AS url,
                    'images/' || regexp_extract(image_urls[1], '([^/]*)$', 1) AS key
             FROM {_REC} WHERE len(image_urls) > 0)
SELECT r.key, arg_max(r.url, (r.snapshot_file, r.pos)) AS url,
       arg_max(i.content, (r.snapshot_file, r.pos)) AS content
FROM rec r JOIN img i ON i.url = r.url GROUP BY r.key
"""

PAGE_FETCH_SUMMARY_SQL = """
SELECT site, CAST(fetched_at AS DATE) AS day, count(*) AS fetches, count(*) FILTER (WHERE http_status = 200) AS ok,
       count(*) FILTER (WHERE http_status <> 200) AS failed, count(DISTINCT url) AS urls,
       count(*) - count(DISTINCT url) AS refetches
FROM crawled_pages GROUP BY 1, 2
"""


def _retention(table: str, source: str, as_of: str, days: int) -> str:
    return f"""
SELECT '{source}' AS source, snapshot_file, {_RUN} AS run_at, count(*) AS records,
       ({_RUN}) IS NULL OR ({_RUN}) >= TIMESTAMP '{as_of}' - INTERVAL {days} DAY AS kept
FROM {table} GROUP BY snapshot_file
"""


PURGE_RAW_SNAPSHOTS_SQL = (_retention("book_snapshots", "books", "2027-01-01 00:00:00", 30) + " UNION ALL "
                           + _retention("quote_snapshots", "quotes", "2027-01-01 00:00:00", 30))


def _with_librairies(body: str) -> str:
    return f"WITH librairies AS ({LIBRAIRIES_SQL})\n{body}"


_MATCH = """(SELECT DISTINCT r.request_id, s.id FROM privacy_requests r JOIN librairies s
   ON s.nom_librairie = r.nom_librairie OR s.contact_nom_hash = r.contact_nom_hash)"""

PRIVACY_REQUEST_MATCHES_SQL = _with_librairies(f"""
SELECT r.request_id, r.kind, r.requested_at, coalesce(m.n, 0) AS matched_rows FROM privacy_requests r
LEFT JOIN (SELECT request_id, count(*) AS n FROM {_MATCH} GROUP BY request_id) m ON m.request_id = r.request_id
""")

ERASE_SUBJECTS_SQL = _with_librairies("""
SELECT * FROM librairies s WHERE NOT EXISTS (
  SELECT 1 FROM privacy_requests r WHERE r.kind = 'erasure'
    AND (s.nom_librairie = r.nom_librairie OR s.contact_nom_hash = r.contact_nom_hash))
""")

EXPORT_SUBJECT_DATA_SQL = _with_librairies(f"""
SELECT r.request_id, r.kind, s.* FROM {_MATCH} m JOIN privacy_requests r ON r.request_id = m.request_id
JOIN librairies s ON s.id = m.id WHERE r.kind IN ('access', 'portability')
""")

PURGE_EXPIRED_BOOKSTORES_SQL = _with_librairies("""
SELECT * FROM librairies WHERE date_import IS NULL OR date_import >= TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 730 DAY
""")

PARTNERSHIP_COHORTS_SQL = _with_librairies("""
SELECT ville, CAST(year(date_partenariat) AS INTEGER) AS year, count(*) AS stores,
       count(DISTINCT nom_librairie) AS names,
       count(*) FILTER (WHERE latitude <> 0 AND longitude <> 0) AS geocoded
FROM librairies GROUP BY 1, 2
""")

UPSERT_PARTNER_BOOKSTORES_SQL = f"""
WITH k AS (SELECT *, trim(nom_librairie, {_WS}) AS k_nom FROM partner_rows),
     first AS (SELECT k_nom, adresse, code_postal,
                      row_number() OVER (ORDER BY min((imported_at, source_file, row_no))) AS new_id
               FROM k GROUP BY k_nom, adresse, code_postal),
     last AS (SELECT source_file, row_no FROM (
               SELECT source_file, row_no, row_number() OVER (PARTITION BY k_nom, adresse, code_postal
                                                              ORDER BY imported_at DESC, source_file DESC, row_no DESC) rn
               FROM k) WHERE rn = 1),
     l AS ({LIBRAIRIES_SQL.replace('SELECT row_number() OVER (ORDER BY source_file, row_no) AS id,',
                                   'SELECT source_file AS sf, row_no AS rn_, ')})
SELECT f.new_id AS id, l.nom_librairie, l.adresse, l.code_postal, l.ville, l.specialite, l.date_partenariat,
       l.longitude, l.latitude, l.geocodage_score, l.date_import, l.contact_nom_hash, l.contact_email_hash,
       l.contact_telephone_hash
FROM last JOIN l ON l.sf = last.source_file AND l.rn_ = last.row_no
JOIN first f ON f.k_nom IS NOT DISTINCT FROM l.nom_librairie AND f.adresse IS NOT DISTINCT FROM l.adresse
            AND f.code_postal IS NOT DISTINCT FROM l.code_postal
"""

PSEUDONYMIZE_CONTACTS_SQL = """
SELECT source_file, row_no, substr(sha256(contact_nom), 1, 16) AS contact_nom_hash,
       substr(sha256(contact_email), 1, 16) AS contact_email_hash,
       substr(sha256(contact_telephone), 1, 16) AS contact_telephone_hash
FROM partner_rows
"""

GEOCODE_OUTCOME_SUMMARY_SQL = f"""
SELECT p.ville, g.outcome, count(*) AS rows,
       CAST(((2 * sum(CAST(g.geocodage_score * 100 AS BIGINT)) + count(*)) // (2 * count(*))) * 0.01
            AS DECIMAL(5,2)) AS mean_score
FROM ({GEOCODE_PARTNER_ADDRESSES_SQL}) g
JOIN partner_rows p ON p.source_file = g.source_file AND p.row_no = g.row_no
GROUP BY p.ville, g.outcome
"""

PRICE_CHANGE_SUMMARY_SQL = f"""
WITH h AS ({BOOK_PRICE_HISTORY_SQL}),
     cat AS (SELECT titre, (arg_max({{'c': categorie}}, (snapshot_file, pos))).c AS categorie
             FROM {_REC} WHERE titre IS NOT NULL GROUP BY titre),
     per_title AS (SELECT titre, count(previous_prix_gbp) AS changes,
                          count(*) FILTER (WHERE previous_prix_gbp = 0) AS zero_prev,
                          sum(CASE WHEN previous_prix_gbp <> 0 THEN (CAST(prix_gbp AS DOUBLE)
                              - CAST(previous_prix_gbp AS DOUBLE)) * 100.0 / CAST(previous_prix_gbp AS DOUBLE) END)
                            AS pct
                   FROM h GROUP BY titre)
SELECT c.categorie, count(*) AS titles, count(*) FILTER (WHERE t.changes > 0) AS changed_titles,
       CAST(sum(t.changes) AS BIGINT) AS changes,
       CASE WHEN sum(t.changes) > 0 AND sum(t.zero_prev) = 0 THEN sum(t.pct) / sum(t.changes) END AS mean_change_pct
FROM per_title t JOIN cat c ON c.titre = t.titre GROUP BY c.categorie
"""

PARTNER_RECORD_CHANGES_SQL = f"""
WITH k AS (
  SELECT *, trim(nom_librairie, {_WS}) AS k_nom,
         lag(source_file) OVER w AS previous_source_file,
         lag(ville) OVER w AS p_ville, lag(specialite) OVER w AS p_specialite,
         lag(date_partenariat) OVER w AS p_date, lag(contact_nom) OVER w AS p_nom,
         lag(contact_email) OVER w AS p_email, lag(contact_telephone) OVER w AS p_tel,
         lag(ca_annuel) OVER w AS p_ca
  FROM partner_rows
  WINDOW w AS (PARTITION BY trim(nom_librairie, {_WS}), adresse, code_postal
               ORDER BY imported_at, source_file, row_no))
SELECT k_nom AS nom_librairie, adresse, code_postal, source_file, row_no, previous_source_file, changed FROM (
  SELECT *, list_filter([
      CASE WHEN ville IS DISTINCT FROM p_ville THEN 'ville' END,
      CASE WHEN specialite IS DISTINCT FROM p_specialite THEN 'specialite' END,
      CASE WHEN date_partenariat IS DISTINCT FROM p_date THEN 'date_partenariat' END,
      CASE WHEN contact_nom IS DISTINCT FROM p_nom THEN 'contact_nom' END,
      CASE WHEN contact_email IS DISTINCT FROM p_email THEN 'contact_email' END,
      CASE WHEN contact_telephone IS DISTINCT FROM p_tel THEN 'contact_telephone' END,
      CASE WHEN ca_annuel IS DISTINCT FROM p_ca THEN 'ca_annuel' END], lambda x: x IS NOT NULL) AS changed
  FROM k WHERE previous_source_file IS NOT NULL)
WHERE len(changed) > 0
"""

_COVERED = (f"(SELECT split_part(image_urls[1], '?', 1) AS cover_url, snapshot_file, pos, titre, categorie, {_P} AS p, "
            f"{_RUN} AS run_at FROM {_REC} WHERE image_urls[1] <> '')")

BOOKS_BY_COVER_SQL = f"""
WITH r AS {_COVERED},
     t AS (SELECT cover_url, titre, min((snapshot_file, pos)) AS first FROM r WHERE titre IS NOT NULL GROUP BY ALL)
SELECT cover_url, coalesce((SELECT list(titre ORDER BY first) FROM t WHERE t.cover_url = r.cover_url), []) AS titles,
       trim(arg_max(categorie, (snapshot_file, pos)) FILTER (WHERE categorie IS NOT NULL), {_WS}) AS categorie,
       count(*) AS records, count(DISTINCT snapshot_file) AS runs, min(snapshot_file) AS first_seen_file,
       max(snapshot_file) AS last_seen_file,
       arg_min(p, (snapshot_file, pos)) FILTER (WHERE p IS NOT NULL) AS first_prix_gbp,
       arg_max(p, (snapshot_file, pos)) FILTER (WHERE p IS NOT NULL) AS last_prix_gbp
FROM r GROUP BY cover_url
"""

CATEGORY_PRICE_INDEX_SQL = f"""
WITH r AS {_COVERED},
     c AS (SELECT cover_url, trim(arg_max(categorie, (snapshot_file, pos)) FILTER (WHERE categorie IS NOT NULL), {_WS})
                  AS categorie FROM r GROUP BY cover_url),
     p AS (SELECT c.categorie, cover_url, CAST(date_trunc('month', run_at) AS DATE) AS month,
                  CAST(arg_max(p, (snapshot_file, pos)) AS DOUBLE) AS price
           FROM r JOIN c USING (cover_url) WHERE p > 0 AND run_at IS NOT NULL GROUP BY ALL),
     m AS (SELECT categorie, month, count(*) AS books, lag(month) OVER (PARTITION BY categorie ORDER BY month) AS before
           FROM p GROUP BY categorie, month),
     x AS (SELECT m.categorie, m.month, count(*) AS matched, exp(avg(ln(a.price / b.price))) AS factor
           FROM m JOIN p a ON a.categorie IS NOT DISTINCT FROM m.categorie AND a.month = m.month
                  JOIN p b ON b.cover_url = a.cover_url AND b.month = m.before GROUP BY ALL)
SELECT m.categorie, m.month, m.books, coalesce(x.matched, 0) AS matched,
       100 * product(coalesce(x.factor, 1)) OVER (PARTITION BY m.categorie ORDER BY m.month) AS price_index
FROM m LEFT JOIN x ON x.categorie IS NOT DISTINCT FROM m.categorie AND x.month = m.month
"""

ADDRESSES_TO_GEOCODE_SQL = f"""
SELECT g.query, any_value(g.outcome) AS outcome, count(*) AS waiting_rows, coalesce(any_value(a.n), 0) AS attempts,
       any_value(a.last) AS last_attempt
FROM ({GEOCODE_PARTNER_ADDRESSES_SQL}) g
LEFT JOIN (SELECT query, count(*) AS n, max(fetched_at) AS last FROM (SELECT DISTINCT * FROM geocoder_responses)
           GROUP BY query) a ON a.query = g.query
WHERE g.outcome <> 'ok' AND trim(g.query, {_WS}) <> '' GROUP BY g.query
"""

# The two methods without a model; 'title_model' has no fixed answers.
CATEGORY_FILL_ACCURACY_SQL = f"""
WITH b AS (SELECT titre, trim(categorie, {_WS}) AS label, regexp_matches(sha256(titre), '^[0-3]') AS held
           FROM ({LIVRES_SQL}) WHERE titre IS NOT NULL AND categorie IS NOT NULL),
     v AS (SELECT h.titre, trim(r.categorie, {_WS}) AS given, count(*) AS n
           FROM b h JOIN {_REC} r ON r.titre = h.titre
                JOIN (SELECT titre, min((snapshot_file, pos)) AS own FROM book_snapshots GROUP BY titre) o ON o.titre = h.titre
           WHERE h.held AND r.categorie IS NOT NULL AND (r.snapshot_file, r.pos) <> o.own GROUP BY ALL),
     a AS (SELECT 'title_vote' AS method, b.label, (SELECT given FROM v WHERE v.titre = b.titre ORDER BY n DESC, given LIMIT 1) AS given
           FROM b WHERE held
           UNION ALL SELECT 'majority', label, (SELECT label FROM b WHERE NOT held GROUP BY label ORDER BY count(*) DESC, label LIMIT 1)
           FROM b WHERE held),
     t AS (SELECT method, label, count(*) AS held_out, count(*) FILTER (WHERE given = label) AS correct FROM a GROUP BY ALL),
     g AS (SELECT method, given AS label, count(*) AS predicted FROM a GROUP BY ALL)
SELECT method, label AS categorie, held_out, coalesce(predicted, 0) AS predicted, correct, correct / held_out AS accuracy,
       correct / predicted AS precision
FROM t LEFT JOIN g USING (method, label)
"""

PRICE_ALERTS_SQL = f"""
SELECT snapshot_file, pos, cover_url, titre, categorie, p AS prix_gbp, low AS previous_lowest_gbp,
       CAST(low - p AS DOUBLE) * 100 / CAST(low AS DOUBLE) AS drop_pct
FROM (SELECT *, min(p) OVER (PARTITION BY cover_url ORDER BY snapshot_file, pos
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS low
      FROM {_COVERED} WHERE p > 0)
WHERE p < low
"""
