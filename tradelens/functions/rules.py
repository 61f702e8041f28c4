"""Default parameters and rule tables, stated as data.

Each job takes these as arguments, so a deployment can track more ports,
commodities, phrases or keyword tiers without changing code.
"""

from __future__ import annotations

# Commodity catalog: key, display label, HS code, fallback trade description,
# and the workbook header texts that identify its price column, in order.
COMMODITIES = [
    ("cocoa", "Cocoa", "1801", "Cocoa beans, whole or broken, raw or roasted", ["Cocoa"]),
    ("gold", "Gold", "7108",
     "Gold (incl. gold plated with platinum), unwrought, semi-mfd, powder", ["Gold"]),
    ("crude_brent", "Crude (Brent)", "2709",
     "Petroleum oils and oils from bituminous minerals, crude", ["Crude oil, Brent"]),
    ("rice", "Rice", "1006", "Rice", ["Rice, Thai 5%", "Rice, Thai, 5%"]),
]
COMMODITY_KEYS = [c[0] for c in COMMODITIES]
COMMODITY_LABELS = {c[0]: c[1] for c in COMMODITIES}
COMMODITY_HS = {c[0]: c[2] for c in COMMODITIES}
HS_NAMES = {c[2]: c[3] for c in COMMODITIES}
TRACKED_HS = [c[2] for c in COMMODITIES]
SERIES_CANDIDATES = {c[0]: c[4] for c in COMMODITIES}

# Trade feed conventions: the all-commodity code, the World area code and its
# ISO stand-in, the unresolved-area marker, the default reporter (Ghana) and
# the default 24-month scope ending December 2023.
TOTAL_HS = "TOTAL"
WORLD_CODE = 0
WORLD_ISO = "W00"
UNKNOWN_ISO = "_X"
DEFAULT_REPORTER_CODE = 288
DEFAULT_REPORTER = "GHA"
DEFAULT_END_MONTH = "2023-12-01"
DEFAULT_MONTHS = 24
FLOW_CODES = {"M": "import", "X": "export"}

# Price workbook layout: marker text of the header row (case-sensitive), rows
# searched for it, and the period label pattern of data rows.
HEADER_MARKER = "Cocoa"
HEADER_SEARCH_ROWS = 20
PERIOD_LABEL = r"^\s*(\d{4})M(\d{2})\s*$"

# Ports and the yearly statistics allowed for them.
PORTS = ["TEMA", "TAKORADI"]
PORT_METRICS = ["vessel_calls", "cargo_tonnes", "import_tonnes", "export_tonnes",
                "transhipment_tonnes", "transit_tonnes", "container_teus"]

# WMO weather interpretation codes and their labels.
WMO_LABELS = {
    0: "Clear sky", 1: "Mainly clear", 2: "Partly cloudy", 3: "Overcast",
    45: "Fog", 48: "Depositing rime fog",
    51: "Light drizzle", 53: "Moderate drizzle", 55: "Dense drizzle",
    56: "Light freezing drizzle", 57: "Dense freezing drizzle",
    61: "Slight rain", 63: "Moderate rain", 65: "Heavy rain",
    66: "Light freezing rain", 67: "Heavy freezing rain",
    71: "Slight snow fall", 73: "Moderate snow fall", 75: "Heavy snow fall",
    77: "Snow grains",
    80: "Slight rain showers", 81: "Moderate rain showers", 82: "Violent rain showers",
    85: "Slight snow showers", 86: "Heavy snow showers",
    95: "Thunderstorm", 96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}

# Weather disruption rules, first match wins: (measure, test, threshold or
# codes, event type, severity). A NULL measurement never matches.
WEATHER_RULES = [
    ("code", "in", [95, 96, 99], "thunderstorm", 4),
    ("wind", ">=", 70.0, "high_wind", 4),
    ("precip", ">=", 30.0, "heavy_rain", 4),
    ("wind", ">=", 50.0, "high_wind", 3),
    ("precip", ">=", 15.0, "heavy_rain", 3),
    ("code", "in", [65, 82], "heavy_rain", 3),
]
# Headline parts appear from these levels on.
HEADLINE_WIND_KPH = 50.0
HEADLINE_PRECIP_MM = 15.0

# News headline keyword tiers (matched as substrings of the lower-cased title).
SEVERITY_TIERS = [
    (4, ["strike", "shutdown", "closure", "closed", "shut down", "fire", "explosion",
         "accident", "killed", "deaths", "fatal", "blockade", "blocked", "halted",
         "suspended", "riot"]),
    (3, ["congestion", "delay", "delays", "backlog", "disruption", "gridlock", "protest",
         "demonstration", "stranded", "shortage"]),
]
DEFAULT_SEVERITY = 2
EVENT_TYPE_RULES = [
    ("strike", ["strike", "walkout", "industrial action"]),
    ("closure", ["shutdown", "closure", "closed", "shut down", "halted", "suspended"]),
    ("accident", ["fire", "explosion", "accident", "collision", "spill", "killed"]),
    ("congestion", ["congestion", "delay", "delays", "backlog", "gridlock", "queue"]),
    ("protest", ["protest", "demonstration", "riot", "blockade", "blocked"]),
    ("policy", ["tariff", "ban", "regulation", "policy", "customs", "duty"]),
    ("weather", ["storm", "flood", "rain", "harmattan", "swell"]),
]
DEFAULT_EVENT_TYPE = "logistics"
# Location gazetteer: substring of the lower-cased title, location code.
LOCATION_RULES = [("tema", "TEMA"), ("takoradi", "TAKORADI")]
DEFAULT_LOCATION = "GHANA"
# Port phrases that make a news article relevant (whole words, any case).
NEWS_PHRASES = ["Tema port", "Takoradi port", "Port of Tema", "Port of Takoradi",
                "Ghana ports", "Ghana port", "Tema harbour", "Takoradi harbour"]
HEADLINE_MAX_CHARS = 500

# Alert display labels.
SEVERITY_LABELS = {4: "severe", 5: "critical"}
DEFAULT_SEVERITY_LABEL = "elevated"
SOURCE_LABELS = {"weather": "Open-Meteo", "gdelt": "GDELT"}

# Moment the dashboard views are evaluated at when no other is given.
DEFAULT_AS_OF = "2024-01-30 12:00:00"
