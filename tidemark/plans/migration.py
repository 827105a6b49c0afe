"""CRM record migration over exported tables: accounts, contacts, opportunities and their
close records, with user, account and option-set lookups.

Lookups are joins, never per-row calls. Dimension lookups are first reduced to one row
per lookup key (the smallest id wins when names repeat), so every join is many-to-one and
keeps exactly the input rows. The user and option-set dimensions have a fixed size and are
broadcast; accounts grow with the data and are joined by shuffle, which adaptive
execution turns into a broadcast at run time when the table is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.expr import blank_to_null, is_blank, parse_date_any, plain_decimal, plain_int
from tidemark.sources import io
from tidemark.sources.tables import read_table

DEFAULT_USER = "Ardel Quennith"
DEFAULT_ACCOUNT = "Quennith Holdings Group"
DATE_PATTERNS = ("yyyy-MM-dd", "d/M/yyyy")

ACCOUNT_FIELDS = [("new_clientcode", "ClientCode"), ("name", "Client"), ("address1_city", "Suburb"),
                  ("address1_stateorprovince", "Region"), ("address1_country", "Country"),
                  ("address1_postalcode", "PostCode"), ("address1_line1", "Address"), ("telephone1", "Phone"),
                  ("address1_primarycontactname", "PrimaryContactName"), ("description", "Notes")]
CONTACT_FIELDS = [("emailaddress1", "EmailAddress"), ("jobtitle", "JobTitle"), ("telephone1", "BusinessPhone"),
                  ("telephone2", "HomePhone"), ("mobilephone", "MobileNumber"), ("address1_fax", "FaxNumber"),
                  ("address1_line1", "Address"), ("address1_city", "Suburb"),
                  ("address1_stateorprovince", "State"), ("address1_postalcode", "PostCode"),
                  ("address1_country", "Country"), ("websiteurl", "WebPage"), ("description", "Description")]
# (target column, input column, option-set attribute, blank gives the attribute's default)
OPTION_FIELDS = [("new_stream", "Stream", "new_stream", True),
                 ("new_region", "Region", "new_region", False),
                 ("new_zone", "Zone", "new_zone", False),
                 ("new_verticalindustry", "VerticalIndustry", "new_verticalindustry", False),
                 ("new_winprobability", "WinProbability", "new_winprobability", False),
                 ("new_expectedmargin", "ExpectedMargin", "new_expectedmargin", False)]
CLOSED_PHASES = {"won": 3, "lost": 4, "cancelled": 4, "no bid": 4}


# --------------------------------------------------------------------------- records

def flatten_records(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Exported records to flat columns: ``{target: source path}``, where a path may
    reach into nested lookup or URL values (``"parentcustomerid.Name"``,
    ``"websiteurl.Url"``)."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


# --------------------------------------------------------------------------- lookups

def name_index(dim: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """One row per case-folded name with the smallest id carrying it."""
    return (dim.where(F.col(name_col).isNotNull())
            .groupBy(F.lower(F.col(name_col)).alias("_k")).agg(F.min(id_col).alias("_id")))


def default_id(dim: DataFrame, name_col: str, id_col: str, name: str) -> Column:
    """The id of the named fallback record, as a scalar subquery."""
    return dim.where(F.col(name_col) == F.lit(name)).agg(F.min(id_col)).scalar()


def lookup_with_default(df: DataFrame, key: Column, index: DataFrame, default: Column, out: str,
                        small: bool = False) -> DataFrame:
    """Left join ``df`` to a name index on lower(key); unmatched or blank keys take ``default``."""
    idx = index.withColumnRenamed("_k", f"_k_{out}").withColumnRenamed("_id", f"_id_{out}")
    idx = F.broadcast(idx) if small else idx
    j = df.join(idx, F.lower(key) == F.col(f"_k_{out}"), "left")
    return j.withColumn(out, F.coalesce(F.col(f"_id_{out}"), default)).drop(f"_k_{out}", f"_id_{out}")


def user_index(users: DataFrame) -> DataFrame:
    return name_index(users, "fullname", "systemuserid")


def account_index(accounts: DataFrame) -> DataFrame:
    return name_index(accounts, "Client", "ClientCode")


def split_person_name(full: Column) -> tuple[Column, Column]:
    """First and second single-space-separated pieces (no trimming; later pieces dropped)."""
    parts = F.split(full, " ", -1)
    return F.get(parts, 0), F.get(parts, 1)


def option_index(options: DataFrame) -> DataFrame:
    """(attribute, case-folded label) -> code, plus each attribute's default code."""
    return (options.groupBy("attribute", F.lower("label").alias("_label"))
            .agg(F.min("code").alias("code")))


def encode_option(df: DataFrame, options: DataFrame, defaults: DataFrame, target: str, source: str,
                  attribute: str, blank_default: bool) -> DataFrame:
    """Label -> integer code for one attribute; blank labels give the attribute's default
    (when ``blank_default``) or NULL; unknown labels give NULL and a reject flag."""
    idx = F.broadcast(options.where(F.col("attribute") == attribute)  # fixed-size option sets
                      .select(F.col("_label").alias(f"_l_{target}"), F.col("code").alias(f"_c_{target}")))
    j = df.join(idx, F.lower(F.col(source)) == F.col(f"_l_{target}"), "left")
    blank = is_blank(F.col(source))
    dflt = defaults.where(F.col("attribute") == attribute).agg(F.min("code")).scalar() if blank_default else F.lit(None)
    code = F.when(blank, dflt).otherwise(F.col(f"_c_{target}")).cast("int")
    bad = ~blank & F.col(f"_c_{target}").isNull()
    return (j.withColumn(target, code).withColumn(f"_bad_{source}", bad)
            .drop(f"_l_{target}", f"_c_{target}"))


def parsed_field(df: DataFrame, target: str, source: str, parser) -> DataFrame:
    """Parse one text column; blank gives NULL, anything else that fails is flagged."""
    v = parser(F.col(source))
    return (df.withColumn(f"_v_{target}", F.when(~is_blank(F.col(source)), v))
            .withColumn(f"_bad_{source}", ~is_blank(F.col(source)) & v.isNull()))


def reject_reasons(df: DataFrame, sources: Sequence[str]) -> Column:
    """Sorted, comma-joined names of the input columns flagged bad; NULL when none."""
    names = F.array_sort(F.filter(F.array(*[F.when(F.col(f"_bad_{s}"), F.lit(s)) for s in sorted(sources)]),
                                  lambda x: x.isNotNull()))
    return F.when(F.size(names) > 0, F.array_join(names, ","))


# --------------------------------------------------------------------------- migrations

def flatten_items(items: DataFrame) -> DataFrame:
    """List items with each lookup (id, value) as its value and each link (url, description)
    as its url."""
    inner = {f.name: next((n for n in ("value", "url") if n in f.dataType.names), None)
             for f in items.schema.fields if isinstance(f.dataType, StructType)}
    return items.select(*[F.col(f"`{c}`.{inner[c]}").alias(c) if inner.get(c) else F.col(f"`{c}`") for c in items.columns])


def export_items(items: DataFrame, path: str) -> DataFrame:
    """Write flat items as CSV with a header and load them again, every column as text.
    Line breaks, quotes and blanks come back as they were; an empty text comes back as NULL."""
    flat = flatten_items(items)
    text = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    flat.write.options(**text, quoteAll="true").csv(path)
    return _read_text_csv(flat.sparkSession, path, flat.columns, text)


def _read_text_csv(spark: SparkSession, path: str, columns: list[str], options: dict[str, str]) -> DataFrame:
    schema = StructType([StructField(c, StringType()) for c in columns])
    read = spark.read.schema(schema).options(**options, multiLine="true", enforceSchema="false").csv(path)
    return read.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns])


def migrate_accounts(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Exported client rows as CRM accounts with the account manager resolved to a user."""
    dflt = default_id(users, "fullname", "systemuserid", DEFAULT_USER)
    base = accounts.select(*[blank_to_null(F.col(s)).alias(t) for t, s in ACCOUNT_FIELDS], "AccountManager")
    out = lookup_with_default(base, F.col("AccountManager"), user_index(users), dflt, "ownerid", small=True)
    return out.select(*[t for t, _ in ACCOUNT_FIELDS], "ownerid")


def migrate_contacts(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Exported contacts with the name split and the parent account resolved by name."""
    first, last = split_person_name(F.col("FullName"))
    dflt = default_id(accounts, "Client", "ClientCode", DEFAULT_ACCOUNT)
    base = contacts.select(blank_to_null(first).alias("firstname"), blank_to_null(last).alias("lastname"),
                           *[blank_to_null(F.col(s)).alias(t) for t, s in CONTACT_FIELDS], "Customer")
    out = lookup_with_default(base, F.col("Customer"), account_index(accounts), dflt, "parentcustomerid")
    return out.select("firstname", "lastname", *[t for t, _ in CONTACT_FIELDS], "parentcustomerid")


def migrate_opportunities(opps: DataFrame, users: DataFrame, accounts: DataFrame, options: DataFrame) -> DataFrame:
    """Exported opportunities with users, client and option labels resolved and money,
    integers and dates parsed; failures are NULL and listed in ``reject_reasons``."""
    uidx = user_index(users)
    udef = default_id(users, "fullname", "systemuserid", DEFAULT_USER)
    adef = default_id(accounts, "Client", "ClientCode", DEFAULT_ACCOUNT)
    df = opps
    df = lookup_with_default(df, F.col("Discoveredby"), uidx, udef, "discoveredby", small=True)
    df = lookup_with_default(df, F.col("Owner"), uidx, udef, "ownerid", small=True)
    df = lookup_with_default(df, F.col("Client"), account_index(accounts), adef, "customerid")
    oidx = option_index(options)
    defaults = options.where(F.col("is_default"))
    for target, source, attribute, blank_default in OPTION_FIELDS:
        df = encode_option(df, oidx, defaults, target, source, attribute, blank_default)
    parsers = [("estimatedvalue", "EstimatedValue", lambda c: plain_decimal(c, 19, 4)),
               ("new_estimatedengineeringhours", "EstimatedEngineeringHours", plain_int),
               ("new_expectedprojectdurationmonths", "ExpectedProjectDuration", plain_int),
               ("finaldecisiondate", "ProposedAwardDate", lambda c: parse_date_any(c, *DATE_PATTERNS)),
               ("new_firstrevenuedate", "FirstRevenueDate", lambda c: parse_date_any(c, *DATE_PATTERNS)),
               ("actualclosedate", "WonLostDate", lambda c: parse_date_any(c, *DATE_PATTERNS))]
    for target, source, parser in parsers:
        df = parsed_field(df, target, source, parser)
    sources = [s for _, s, _, _ in OPTION_FIELDS] + [s for _, s, _ in parsers]
    stage = F.when(F.lower(F.col("SalesPhase")) == "quoted", 3).otherwise(1).cast("int")
    return df.select(F.col("ProjectName").alias("name"), "discoveredby", "ownerid", "customerid",
                     *[t for t, _, _, _ in OPTION_FIELDS],
                     *[F.col(f"_v_{t}").alias(t) for t, _, _ in parsers], blank_to_null(F.col("ProjectDescription")).alias("quotecomments"),
                     stage.alias("stage"), reject_reasons(df, sources).alias("reject_reasons"))


def derive_close_records(opps: DataFrame) -> DataFrame:
    """Close records of won (status 3) and lost, cancelled or no-bid (status 4) deals."""
    phase = F.lower(F.col("SalesPhase"))
    status = F.when(phase == "won", 3).otherwise(4).cast("int")
    date = F.when(~is_blank(F.col("WonLostDate")), parse_date_any(F.col("WonLostDate"), *DATE_PATTERNS))
    value = F.when(~is_blank(F.col("EstimatedValue")), plain_decimal(F.col("EstimatedValue"), 19, 4))
    return (opps.where(phase.isin(list(CLOSED_PHASES)))
            .select(F.col("ProjectName").alias("opportunity"), status.alias("statuscode"),
                    date.alias("actualend"), value.alias("actualrevenue")))


def full_refresh(spark: SparkSession, target_dir: str, accounts: DataFrame, contacts: DataFrame,
                 opps: DataFrame, users: DataFrame, options: DataFrame) -> DataFrame:
    """Overwrite the four targets in order: accounts, then contacts and opportunities
    (their account lookups read the freshly written accounts), then close records.
    Ids are the exported codes, so a rerun writes identical tables."""
    paths = {t: f"{target_dir}/{t}" for t in ("accounts", "contacts", "opportunities", "closes")}
    migrate_accounts(accounts, users).write.mode("overwrite").parquet(paths["accounts"])
    written = spark.read.parquet(paths["accounts"])
    # Account lookups see the written accounts: name -> new_clientcode.
    account_dim = written.select(F.coalesce(F.col("name"), F.lit("")).alias("Client"),
                                 F.col("new_clientcode").alias("ClientCode"))
    migrate_contacts(contacts, account_dim).write.mode("overwrite").parquet(paths["contacts"])
    opp_rows = migrate_opportunities(opps, users, account_dim, options)
    opp_rows.write.mode("overwrite").parquet(paths["opportunities"])
    derive_close_records(opps).write.mode("overwrite").parquet(paths["closes"])
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("target"),
                                                                                        "row_count")
              for t, p in paths.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --------------------------------------------------------------------------- table jobs

def migrate_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return migrate_accounts(read_table(spark, data_dir, "crm_accounts"), read_table(spark, data_dir, "crm_users"))


def migrate_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return migrate_contacts(read_table(spark, data_dir, "crm_contacts"), read_table(spark, data_dir, "crm_accounts"))


def migrate_opportunities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.session import new_run_dir
    out = migrate_opportunities(read_table(spark, data_dir, "crm_opportunities"),
                                read_table(spark, data_dir, "crm_users"),
                                read_table(spark, data_dir, "crm_accounts"),
                                read_table(spark, data_dir, "option_sets")).persist()
    out.where(F.col("reject_reasons").isNotNull()).write.mode("errorifexists").parquet(
        f"{new_run_dir(spark, 'opportunity_rejects')}/rejects")
    return out


def derive_close_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_close_records(read_table(spark, data_dir, "crm_opportunities"))


def crm_full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh twice into the same targets; the second run must change nothing."""
    from tidemark.session import new_run_dir
    target = new_run_dir(spark, "crm_refresh")
    args = [read_table(spark, data_dir, t) for t in
            ("crm_accounts", "crm_contacts", "crm_opportunities", "crm_users", "option_sets")]
    full_refresh(spark, target, *args)
    return full_refresh(spark, target, *args)


# --------------------------------------------------------------------------- result SQL

def _user_lookup_sql(col: str) -> str:
    return f"""COALESCE((SELECT MIN(u.systemuserid) FROM crm_users u WHERE lower(u.fullname) = lower(o.{col})),
              (SELECT MIN(systemuserid) FROM crm_users WHERE fullname = '{DEFAULT_USER}'))"""


def _account_lookup_sql(col: str) -> str:
    return f"""COALESCE((SELECT MIN(a.ClientCode) FROM crm_accounts a WHERE lower(a.Client) = lower(o.{col})),
              (SELECT MIN(ClientCode) FROM crm_accounts WHERE Client = '{DEFAULT_ACCOUNT}'))"""


MIGRATE_ACCOUNTS_SQL = f"""
SELECT {", ".join(f"NULLIF({s}, '') AS {t}" for t, s in ACCOUNT_FIELDS)}, {_user_lookup_sql('AccountManager')} AS ownerid
FROM crm_accounts o
"""
MIGRATE_CONTACTS_SQL = f"""
SELECT NULLIF(string_split(FullName, ' ')[1], '') AS firstname, NULLIF(string_split(FullName, ' ')[2], '') AS lastname,
       {", ".join(f"NULLIF({s}, '') AS {t}" for t, s in CONTACT_FIELDS)}, {_account_lookup_sql('Customer')} AS parentcustomerid
FROM crm_contacts o
"""


def _date_sql(c: str) -> str:
    return (f"COALESCE(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END, "
            f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END)")


def _dec_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({c} AS DECIMAL(19, 4)) END"


def _int_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def _opts_sql() -> str:
    parts = []
    for target, source, attribute, blank_default in OPTION_FIELDS:
        found = f"(SELECT MIN(code) FROM option_sets s WHERE s.attribute = '{attribute}' AND lower(s.label) = lower(o.{source}))"
        dflt = (f"(SELECT MIN(code) FROM option_sets WHERE attribute = '{attribute}' AND is_default)"
                if blank_default else "NULL")
        parts.append(f"CAST(CASE WHEN {_blank('o.' + source)} THEN {dflt} ELSE {found} END AS INTEGER) AS {target}")
        parts.append(f"(NOT {_blank('o.' + source)} AND {found} IS NULL) AS bad_{source}")
    return ",\n       ".join(parts)


_PARSED = [("estimatedvalue", "EstimatedValue", _dec_sql), ("new_estimatedengineeringhours", "EstimatedEngineeringHours", _int_sql),
           ("new_expectedprojectdurationmonths", "ExpectedProjectDuration", _int_sql),
           ("finaldecisiondate", "ProposedAwardDate", _date_sql), ("new_firstrevenuedate", "FirstRevenueDate", _date_sql),
           ("actualclosedate", "WonLostDate", _date_sql)]
_ALL_SOURCES = sorted([s for _, s, _, _ in OPTION_FIELDS] + [s for _, s, _ in _PARSED])

MIGRATE_OPPORTUNITIES_SQL = f"""
WITH x AS (
SELECT o.ProjectName AS name, {_user_lookup_sql('Discoveredby')} AS discoveredby, {_user_lookup_sql('Owner')} AS ownerid,
       {_account_lookup_sql('Client')} AS customerid,
       {_opts_sql()},
       {", ".join(f"CASE WHEN NOT {_blank('o.' + s)} THEN {fn('o.' + s)} END AS {t}, (NOT {_blank('o.' + s)} AND {fn('o.' + s)} IS NULL) AS bad_{s}" for t, s, fn in _PARSED)},
       NULLIF(o.ProjectDescription, '') AS quotecomments,
       CASE WHEN lower(o.SalesPhase) = 'quoted' THEN 3 ELSE 1 END AS stage
FROM crm_opportunities o)
SELECT name, discoveredby, ownerid, customerid, {", ".join(t for t, _, _, _ in OPTION_FIELDS)}, estimatedvalue,
       new_estimatedengineeringhours, new_expectedprojectdurationmonths, finaldecisiondate, new_firstrevenuedate,
       actualclosedate, quotecomments, stage,
       NULLIF(concat_ws(',', {", ".join(f"CASE WHEN bad_{s} THEN '{s}' END" for s in _ALL_SOURCES)}), '') AS reject_reasons
FROM x
"""
DERIVE_CLOSE_RECORDS_SQL = f"""
SELECT ProjectName AS opportunity, CASE WHEN lower(SalesPhase) = 'won' THEN 3 ELSE 4 END AS statuscode,
       CASE WHEN NOT {_blank('WonLostDate')} THEN {_date_sql('WonLostDate')} END AS actualend,
       CASE WHEN NOT {_blank('EstimatedValue')} THEN {_dec_sql('EstimatedValue')} END AS actualrevenue
FROM crm_opportunities WHERE lower(SalesPhase) IN ('won', 'lost', 'cancelled', 'no bid')
"""
CRM_FULL_REFRESH_SQL = f"""
SELECT 'accounts' AS target, (SELECT COUNT(*) FROM crm_accounts) AS row_count
UNION ALL SELECT 'contacts', (SELECT COUNT(*) FROM crm_contacts)
UNION ALL SELECT 'opportunities', (SELECT COUNT(*) FROM crm_opportunities)
UNION ALL SELECT 'closes', (SELECT COUNT(*) FROM ({DERIVE_CLOSE_RECORDS_SQL}) c)
"""
