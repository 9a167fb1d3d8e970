"""Schemas of the raw inputs and of the cleaned tables ``livres``, ``citations`` and ``librairies``.

Table and column names keep the catalogue's own (French) naming.
"""

from pyspark.sql import types as T

RAW_BOOK = T.StructType([
    T.StructField("titre", T.StringType()),
    T.StructField("prix", T.StringType()),
    T.StructField("note", T.IntegerType()),
    T.StructField("disponibilite", T.StringType()),
    T.StructField("categorie", T.StringType()),
    T.StructField("image_urls", T.ArrayType(T.StringType())),
    T.StructField("date_collecte", T.StringType()),
])

RAW_QUOTE = T.StructType([
    T.StructField("texte", T.StringType()),
    T.StructField("auteur", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("date_collecte", T.StringType()),
])

# Raw snapshot records carry their file and 0-based position in it.
BOOK_SNAPSHOT = T.StructType([
    T.StructField("snapshot_file", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    *RAW_BOOK.fields,
])

QUOTE_SNAPSHOT = T.StructType([
    T.StructField("snapshot_file", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    *RAW_QUOTE.fields,
])

PARTNER_COLUMNS = ["nom_librairie", "adresse", "code_postal", "ville", "contact_nom", "contact_email",
                   "contact_telephone", "ca_annuel", "date_partenariat", "specialite"]

PARTNER = T.StructType([
    T.StructField("nom_librairie", T.StringType()),
    T.StructField("adresse", T.StringType()),
    T.StructField("code_postal", T.StringType()),
    T.StructField("ville", T.StringType()),
    T.StructField("contact_nom", T.StringType()),
    T.StructField("contact_email", T.StringType()),
    T.StructField("contact_telephone", T.StringType()),
    T.StructField("ca_annuel", T.LongType()),
    T.StructField("date_partenariat", T.DateType()),
    T.StructField("specialite", T.StringType()),
])

PARTNER_FILE_ROWS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    *PARTNER.fields,
])

LIVRES_COLUMNS = ["id", "titre", "prix_gbp", "prix_eur", "note", "disponibilite", "categorie", "date_collecte"]
CITATIONS_COLUMNS = ["id", "texte", "auteur", "tags", "date_collecte"]
LIBRAIRIES_COLUMNS = ["id", "nom_librairie", "adresse", "code_postal", "ville", "specialite", "date_partenariat",
                      "longitude", "latitude", "geocodage_score", "date_import", "contact_nom_hash",
                      "contact_email_hash", "contact_telephone_hash"]

LIVRES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("titre", T.StringType()),
    T.StructField("prix_gbp", T.DecimalType(10, 2)),
    T.StructField("prix_eur", T.DecimalType(10, 2)),
    T.StructField("note", T.IntegerType()),
    T.StructField("disponibilite", T.StringType()),
    T.StructField("categorie", T.StringType()),
    T.StructField("date_collecte", T.TimestampNTZType()),
])

CITATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("texte", T.StringType()),
    T.StructField("auteur", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("date_collecte", T.TimestampNTZType()),
])

LIBRAIRIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("nom_librairie", T.StringType()),
    T.StructField("adresse", T.StringType()),
    T.StructField("code_postal", T.StringType()),
    T.StructField("ville", T.StringType()),
    T.StructField("specialite", T.StringType()),
    T.StructField("date_partenariat", T.DateType()),
    T.StructField("longitude", T.DecimalType(10, 6)),
    T.StructField("latitude", T.DecimalType(10, 6)),
    T.StructField("geocodage_score", T.DecimalType(5, 2)),
    T.StructField("date_import", T.TimestampNTZType()),
    T.StructField("contact_nom_hash", T.StringType()),
    T.StructField("contact_email_hash", T.StringType()),
    T.StructField("contact_telephone_hash", T.StringType()),
])

# Column length limits of the typed tables, used to quarantine rows a table would refuse.
BOOK_LENGTH_LIMITS = {"titre": 500, "prix": 50, "disponibilite": 100, "categorie": 100}
QUOTE_LENGTH_LIMITS = {"auteur": 200}
BOOKSTORE_LENGTH_LIMITS = {"nom_librairie": 200, "adresse": 300, "code_postal": 10, "ville": 100,
                           "specialite": 100}
