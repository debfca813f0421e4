"""Location parameters for the predefined queries. The operators accept other values as arguments."""

CARRIER_COUNTRY = "Ostrevia"
CLOSED_COUNTRY = "Halvenmark"
SOURCE_AIRPORT = "Zhoravel Capital International Airport"
TARGET_AIRPORT = "Pellumbra International Airport"

# Search terms for looking up the exact names of the source and target airports.
SEARCH_CITIES = ("Zhoravel", "Pellumbra")
SEARCH_COUNTRIES = ("Kessandria", "Ostrevia")
SEARCH_FRAGMENTS = ("Zhoravel Capital", "Pellumbra")

# A city with several airports.
METROPOLIS = {"city": "Eldwyck", "country": "Brennovar"}
