"""The observation record: 82 fields bound by position.

Landed synoptic CSV files carry a header of French field names, but readers bind
fields by position, so every reader relies on the order below. Each field has the
source name used in file headers, the English column name used throughout the
library, and a Spark type. Measurements are 32-bit floats; identifiers, texts,
labels and area codes are strings, because area codes such as ``2A`` or ``01``
and nine-digit EPCI codes do not survive a float.
"""

from __future__ import annotations

from pyspark.sql import types as T

FLOAT = T.FloatType()
STRING = T.StringType()

# Source header names of the 82 observation fields, in file order, with our
# column name and type for each.
OBSERVATION_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("ID OMM station", "station_id", STRING),
    ("Date", "observed_at_raw", STRING),
    ("Pression au niveau mer", "sea_level_pressure", FLOAT),
    ("Variation de pression en 3 heures", "pressure_change_3h", FLOAT),
    ("Type de tendance barométrique", "pressure_tendency_code", FLOAT),
    ("Direction du vent moyen 10 mn", "wind_direction_10min", FLOAT),
    ("Vitesse du vent moyen 10 mn", "wind_speed_10min", FLOAT),
    ("Température", "temperature_k", FLOAT),
    ("Point de rosée", "dew_point", FLOAT),
    ("Humidité", "humidity", FLOAT),
    ("Visibilité horizontale", "horizontal_visibility", FLOAT),
    ("Temps présent", "present_weather_code", FLOAT),
    ("Temps passé 1", "past_weather_1_code", FLOAT),
    ("Temps passé 2", "past_weather_2_code", FLOAT),
    ("Nebulosité totale", "total_cloud_cover", FLOAT),
    ("Nébulosité des nuages de l'étage inférieur", "low_cloud_cover", FLOAT),
    ("Hauteur de la base des nuages de l'étage inférieur", "low_cloud_base_height", FLOAT),
    ("Type des nuages de l'étage inférieur", "low_cloud_type", FLOAT),
    ("Type des nuages de l'étage moyen", "mid_cloud_type", FLOAT),
    ("Type des nuages de l'étage supérieur", "high_cloud_type", FLOAT),
    ("Pression station", "station_pressure", FLOAT),
    ("Niveau barométrique", "barometric_level", FLOAT),
    ("Géopotentiel", "geopotential", FLOAT),
    ("Variation de pression en 24 heures", "pressure_change_24h", FLOAT),
    ("Température minimale sur 12 heures", "min_temperature_12h_k", FLOAT),
    ("Température minimale sur 24 heures", "min_temperature_24h_k", FLOAT),
    ("Température maximale sur 12 heures", "max_temperature_12h_k", FLOAT),
    ("Température maximale sur 24 heures", "max_temperature_24h_k", FLOAT),
    ("Température minimale du sol sur 12 heures", "min_ground_temperature_12h_k", FLOAT),
    ("Méthode de mesure Température du thermomètre mouillé", "wet_bulb_method", FLOAT),
    ("Température du thermomètre mouillé", "wet_bulb_temperature", FLOAT),
    ("Rafale sur les 10 dernières minutes", "gust_10min", FLOAT),
    ("Rafales sur une période", "gust_over_period", FLOAT),
    ("Periode de mesure de la rafale", "gust_period", FLOAT),
    ("Etat du sol", "ground_state", FLOAT),
    ("Hauteur totale de la couche de neige,glace,autre au sol", "snow_depth", FLOAT),
    ("Hauteur de la neige fraîche", "fresh_snow_depth", FLOAT),
    ("Periode de mesure de la neige fraiche", "fresh_snow_period", FLOAT),
    ("Précipitations dans la dernière heure", "precipitation_1h", FLOAT),
    ("Précipitations dans les 3 dernières heures", "precipitation_3h", FLOAT),
    ("Précipitations dans les 6 dernières heures", "precipitation_6h", FLOAT),
    ("Précipitations dans les 12 dernières heures", "precipitation_12h", FLOAT),
    ("Précipitations dans les 24 dernières heures", "precipitation_24h", FLOAT),
    ("Phénomène spécial 1", "special_phenomenon_1", FLOAT),
    ("Phénomène spécial 2", "special_phenomenon_2", FLOAT),
    ("Phénomène spécial 3", "special_phenomenon_3", FLOAT),
    ("Phénomène spécial 4", "special_phenomenon_4", FLOAT),
    ("Nébulosité couche nuageuse 1", "cloud_layer_1_cover", FLOAT),
    ("Type nuage 1", "cloud_layer_1_type", FLOAT),
    ("Hauteur de base 1", "cloud_layer_1_base_height", FLOAT),
    ("Nébulosité couche nuageuse 2", "cloud_layer_2_cover", FLOAT),
    ("Type nuage 2", "cloud_layer_2_type", FLOAT),
    ("Hauteur de base 2", "cloud_layer_2_base_height", FLOAT),
    ("Nébulosité couche nuageuse 3", "cloud_layer_3_cover", FLOAT),
    ("Type nuage 3", "cloud_layer_3_type", FLOAT),
    ("Hauteur de base 3", "cloud_layer_3_base_height", FLOAT),
    ("Nébulosité couche nuageuse 4", "cloud_layer_4_cover", FLOAT),
    ("Type nuage 4", "cloud_layer_4_type", FLOAT),
    ("Hauteur de base 4", "cloud_layer_4_base_height", FLOAT),
    ("Coordonnees", "coordinates", STRING),
    ("Nom", "station_name", STRING),
    ("Type de tendance barométrique.1", "pressure_tendency_label", STRING),
    ("Temps passé 1.1", "past_weather_1_label", STRING),
    ("Temps présent.1", "present_weather_label", STRING),
    ("Température (°C)", "temperature_c", FLOAT),
    ("Température minimale sur 12 heures (°C)", "min_temperature_12h_c", FLOAT),
    ("Température minimale sur 24 heures (°C)", "min_temperature_24h_c", FLOAT),
    ("Température maximale sur 12 heures (°C)", "max_temperature_12h_c", FLOAT),
    ("Température maximale sur 24 heures (°C)", "max_temperature_24h_c", FLOAT),
    ("Température minimale du sol sur 12 heures (en °C)", "min_ground_temperature_12h_c", FLOAT),
    ("Latitude", "latitude", FLOAT),
    ("Longitude", "longitude", FLOAT),
    ("Altitude", "altitude", FLOAT),
    ("communes (name)", "commune_name", STRING),
    ("communes (code)", "commune_code", STRING),
    ("EPCI (name)", "epci_name", STRING),
    ("EPCI (code)", "epci_code", STRING),
    ("department (name)", "department_name", STRING),
    ("department (code)", "department_code", STRING),
    ("region (name)", "region_name", STRING),
    ("region (code)", "region_code", STRING),
    ("mois_de_l_annee,index", "month_and_index", STRING),
]

FIELD_COUNT = len(OBSERVATION_FIELDS)
SOURCE_NAMES: list[str] = [source for source, _, _ in OBSERVATION_FIELDS]
COLUMN_NAMES: list[str] = [name for _, name, _ in OBSERVATION_FIELDS]
FLOAT_COLUMNS: list[str] = [name for _, name, dtype in OBSERVATION_FIELDS if dtype == FLOAT]

# Field separator of the landed synoptic files and of our chunked export.
SEPARATOR = ";"
# Header line of a landed file, as written by the national feed.
HEADER_LINE = SEPARATOR.join(SOURCE_NAMES)
# Name of the dense row index that the chunked export appends as field 83.
ROW_INDEX = "row_index"
# Name of the text column for what a raw line holds after its 82nd field.
SURPLUS = "surplus_fields"

OBSERVATION_SCHEMA = T.StructType([T.StructField(name, dtype, True) for _, name, dtype in OBSERVATION_FIELDS])
TEXT_SCHEMA = T.StructType([T.StructField(name, STRING, True) for name in COLUMN_NAMES])


def observation_schema(with_row_index: bool = False, as_text: bool = False) -> T.StructType:
    """Schema of the 82-field record, optionally all text, optionally with the export's index and surplus fields."""
    base = TEXT_SCHEMA if as_text else OBSERVATION_SCHEMA
    fields = list(base.fields)
    if with_row_index:
        fields += [T.StructField(ROW_INDEX, T.LongType(), True), T.StructField(SURPLUS, STRING, True)]
    return T.StructType(fields)


def to_ddl(schema: T.StructType) -> str:
    """DDL string for ``from_csv``; names are backquoted so any text is safe."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
