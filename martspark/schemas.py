"""Declared schemas of every table the reports read.

Schemas are explicit and applied on read; nothing is inferred. Money is decimal, ids are
bigint, counts and measures are int or bigint as delivered.
"""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "STRING": T.StringType(), "BIGINT": T.LongType(), "INT": T.IntegerType(),
    "DATE": T.DateType(), "TIMESTAMP_NTZ": T.TimestampNTZType(), "DOUBLE": T.DoubleType(),
}


def _type(name: str) -> T.DataType:
    name = name.strip().upper()
    if name.startswith("DECIMAL("):
        precision, scale = name[len("DECIMAL("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _schema(columns: str) -> T.StructType:
    """Schema from ``"name TYPE, name TYPE, ..."`` (usable before a session exists)."""
    fields = []
    for part in columns.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(type_name), True))
    return T.StructType(fields)


RETAIL_LINES = _schema(
    "row_id BIGINT, order_id STRING, order_date DATE, ship_date DATE, ship_mode STRING, "
    "customer_id STRING, customer_name STRING, segment STRING, country STRING, city STRING, "
    "state STRING, postal_code STRING, region STRING, product_id STRING, category STRING, "
    "sub_category STRING, product_name STRING, sales DECIMAL(18,4), quantity INT, "
    "discount DECIMAL(5,4), profit DECIMAL(18,4)")

SHOPPERS = _schema(
    "c_custkey BIGINT, c_name STRING, c_address STRING, c_nationkey INT, c_phone STRING, "
    "c_acctbal DECIMAL(15,2), c_mktsegment STRING, c_comment STRING")

SHOPPER_ORDERS = _schema(
    "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DECIMAL(15,2), "
    "o_orderdate DATE, o_orderpriority STRING, o_clerk STRING, o_shippriority INT, o_comment STRING")

METER_READINGS = _schema(
    "contract_id BIGINT, config_id BIGINT, client_id BIGINT, date_id BIGINT, "
    "billed_amount DECIMAL(18,2), consumption INT, cumulative_consumption BIGINT, "
    "days_to_contract_end BIGINT, received_at TIMESTAMP_NTZ")

METER_CONFIGS = _schema(
    "config_id BIGINT, delivery_point STRING, profile_type STRING, dials STRING, "
    "config_start DATE, config_end DATE, subscribed_kva INT, address STRING")

ENERGY_CLIENTS = _schema(
    "client_id BIGINT, name STRING, country STRING, region_name STRING, postal_code STRING, "
    "created_on DATE")

CALENDAR_DAYS = _schema(
    "date_id BIGINT, day INT, weekday STRING, month INT, year INT, season STRING, day_type STRING")

FEED_LINES = _schema("file_name STRING, line_no BIGINT, line STRING")

PURCHASE_CONTRACTS = _schema(
    "contract_id BIGINT, producer_id BIGINT, distributor_id BIGINT, start_date_id BIGINT, "
    "end_date_id BIGINT, unit_price DECIMAL(12,4), planned_volume BIGINT, "
    "contract_amount DECIMAL(18,2), signed_on DATE")

PRODUCERS = _schema(
    "producer_id BIGINT, name STRING, producer_type STRING, country STRING, region_name STRING, "
    "postal_code STRING, partner_since DATE, created_on DATE, email STRING, active INT, "
    "emissions INT")

SUPPLY_CONTRACTS = _schema(
    "contract_id BIGINT, period_no INT, period_start DATE, period_end DATE, annual_reference BIGINT, "
    "broker STRING, channel STRING, billing_mode STRING, terminated_on DATE")

DISTRIBUTORS = _schema(
    "distributor_id BIGINT, name STRING, distributor_type STRING, capacity BIGINT, email STRING, "
    "tariff_type STRING, partner_since DATE, created_on DATE, region_name STRING")

PURCHASE_CONTRACT_DETAILS = _schema(
    "contract_id BIGINT, label STRING, description STRING, billing_mode STRING, active INT, flexible INT")

CORPUS_LINES = _schema("file_name STRING, line_no BIGINT, line STRING")

TABLES: dict[str, T.StructType] = {
    "retail_lines": RETAIL_LINES,
    "shoppers": SHOPPERS,
    "shopper_orders": SHOPPER_ORDERS,
    "meter_readings": METER_READINGS,
    "meter_configs": METER_CONFIGS,
    "energy_clients": ENERGY_CLIENTS,
    "snapshot_days": CALENDAR_DAYS,
    "purchase_days": CALENDAR_DAYS,
    "feed_lines": FEED_LINES,
    "purchase_contracts": PURCHASE_CONTRACTS,
    "producers": PRODUCERS,
    "supply_contracts": SUPPLY_CONTRACTS,
    "distributors": DISTRIBUTORS,
    "purchase_contract_details": PURCHASE_CONTRACT_DETAILS,
    "corpus_lines": CORPUS_LINES,
}

# Column names of the delivered French CSV files, in file order, beside our English names.
# The daily consumption feed (one file per delivery):
CONSUMPTION_FEED_HEADER = [
    "ID_CONTRACT", "ID_CONF", "ID_CLIENT", "ID_DATE", "MONTANT_FACTURÉ", "CONSOMMATION",
    "CONSOMMATION_CUMULÉE", "JOURS_AVANT_FIN_CONTRAT",
]
CONSUMPTION_FEED_SCHEMA = _schema(
    "contract_id BIGINT, config_id BIGINT, client_id BIGINT, date_id BIGINT, "
    "billed_amount DECIMAL(18,2), consumption INT, cumulative_consumption BIGINT, "
    "days_to_contract_end BIGINT")

# The technical configuration file of the meters:
METER_CONFIG_HEADER = [
    "ID_CONF", "POINT_DE_LIVRAISON", "TYPE_DE_PROFIL", "CADRANS", "DATE_DÉBUT_CONFIGURATION",
    "DATE_FIN_CONFIGURATION", "PUISSANCE_SOUSCRITE", "ADRESSE",
]

# The further files of both stars:
ENERGY_CLIENT_HEADER = ["ID_CLIENT", "NOM", "PAYS", "RÉGION", "CODE_POSTALE", "DATE_CRÉATION"]
CALENDAR_HEADER = ["ID_DATE", "JOUR", "JOUR_SEMAINE", "MOIS", "ANNEE", "SAISON", "TYPE_JOUR"]
SUPPLY_CONTRACT_HEADER = [
    "ID_CONTRACT", "N_PÉRIODE", "DATE_DÉBUT_PÉRIODE", "DATE_FIN_PÉRIODE_PRÉVUE", "CAR", "COURTIER",
    "CANAL_SOUSCRIPTION", "MODE_DE_FACTURATION", "DATE_RÉSILIATION",
]
PURCHASE_CONTRACT_HEADER = [
    "ID_CONTRAT", "ID_PRODUCTEUR", "ID_DISTRIBUTEUR", "ID_DATE_DEBUT", "ID_DATE_FIN", "PRIX_UNITAIRE",
    "VOLUME_PREVUE", "MONTANT_CONTRAT", "DATE_SIGNATURE",
]
PRODUCER_HEADER = [
    "ID_PRODUCTEUR", "NOM", "TYPE_PRODUCTEUR", "PAYS", "REGION", "CODE_POSTAL", "DATE_COLLABORATION",
    "DATE_CREATION", "EMAIL", "ACTIF", "EMISSIONS",
]
DISTRIBUTOR_HEADER = [
    "ID_DISTRIBUTEUR", "NOM", "TYPE_DISTRIBUTEUR", "CAPACITE", "EMAIL", "TYPE_TARIF", "DATE_COLLABORATION",
    "DATE_CREATION", "REGION",
]
PURCHASE_CONTRACT_DETAIL_HEADER = [
    "ID_CONTRACT", "LIBELLE", "DESCRIPTION", "MODE_FACTURATION", "STATUT_ACTIF", "FLEXIBILITE_CONTRAT",
]

# Table -> columns and header of its delivered files.
DELIVERED: dict[str, tuple[T.StructType, list[str]]] = {
    "meter_readings": (CONSUMPTION_FEED_SCHEMA, CONSUMPTION_FEED_HEADER),
    "meter_configs": (METER_CONFIGS, METER_CONFIG_HEADER),
    "energy_clients": (ENERGY_CLIENTS, ENERGY_CLIENT_HEADER),
    "snapshot_days": (CALENDAR_DAYS, CALENDAR_HEADER),
    "supply_contracts": (SUPPLY_CONTRACTS, SUPPLY_CONTRACT_HEADER),
    "purchase_contracts": (PURCHASE_CONTRACTS, PURCHASE_CONTRACT_HEADER),
    "producers": (PRODUCERS, PRODUCER_HEADER),
    "distributors": (DISTRIBUTORS, DISTRIBUTOR_HEADER),
    "purchase_days": (CALENDAR_DAYS, CALENDAR_HEADER),
    "purchase_contract_details": (PURCHASE_CONTRACT_DETAILS, PURCHASE_CONTRACT_DETAIL_HEADER),
}


def renamed(schema: T.StructType, names: list[str]) -> T.StructType:
    """The same types under other column names, in order."""
    if len(names) != len(schema.fields):
        raise ValueError("one name per field is required")
    return T.StructType([T.StructField(n, f.dataType, True) for n, f in zip(names, schema.fields)])
