"""Reference data and thresholds for the marketplace.

Label mappings associate a search substring with a label. Order matters: the first matching entry
takes precedence, regardless of where in the text the match occurs.
"""

from __future__ import annotations


def _labels(*entries: str | tuple[str, str]) -> dict[str, str]:
    """Map lowercased keywords to labels. Each entry is a (keyword, label) pair or a string used as both."""
    pairs = (entry if isinstance(entry, tuple) else (entry, entry) for entry in entries)
    return {keyword.lower(): label for keyword, label in pairs}


SITE_ORIGIN = "https://market.example"

CATEGORIES = ("cars", "phones", "property")
CONDITIONS = ("New", "Used", "N/A")
PRICE_TIERS = ("budget", "mid", "premium", "unknown")

UNKNOWN_LOCATION = "Unknown"
OTHER_LABEL = "Other"

# Substring present when the site returned adverts rather than a challenge page.
PAYLOAD_MARKER = "adverts_list"
MIN_PAGES_PER_REQUEST = 3
SNIPPET_LENGTH = 200

# Sellers enter placeholders such as 1 or 111 to avoid disclosing a price. Market analyses exclude these.
MIN_REAL_PRICE = 200
# Minimum number of listings required to publish a group's prices.
MIN_GROUP_SIZE = 5

# Phrases that indicate a missing price, and currency symbols in the order they are stripped.
NO_PRICE_PHRASES = ("negotiable", "neg.", "contact", "call", "n/a", "free offer")
CURRENCY_MARKS = ("ksh", "ks", "kes")

# Inclusive upper bounds of the budget and mid tiers, in shillings.
TIER_BOUNDS = {
    "cars": (500_000, 2_000_000),
    "phones": (10_000, 50_000),
    "property": (15_000, 50_000),
}
DEFAULT_TIER_BOUNDS = (10_000, 100_000)

# Car price histogram buckets and their exclusive upper bounds, in shillings.
CAR_PRICE_BANDS = {
    "Under 200K": 200_000,
    "200K – 500K": 500_000,
    "500K – 1M": 1_000_000,
    "1M – 2M": 2_000_000,
    "2M – 5M": 5_000_000,
    "Over 5M": float("inf"),
}

# Cities, followed by the estates and satellite towns that map to a city.
CITIES = (
    "Nairobi",
    "Mombasa",
    "Kisumu",
    "Nakuru",
    "Eldoret",
    "Thika",
    "Ruiru",
    "Kikuyu",
    "Machakos",
    "Meru",
    "Nyeri",
    "Kitale",
    "Malindi",
    "Garissa",
    "Kisii",
    "Kakamega",
    "Embu",
    "Athi River",
    "Ongata Rongai",
    "Limuru",
    "Ngong",
)
ESTATES = {
    "Nairobi": (
        "westlands",
        "karen",
        "kilimani",
        "lavington",
        "parklands",
        "eastleigh",
        "kasarani",
        "embakasi",
        "langata",
        "south b",
        "south c",
        "kileleshwa",
        "upperhill",
        "upper hill",
        "cbd",
        "industrial area",
        "ruaraka",
        "roysambu",
        "zimmerman",
        "githurai",
        "kayole",
        "komarock",
        "donholm",
        "buruburu",
        "umoja",
        "pipeline",
        "fedha",
        "utawala",
        "syokimau",
        "kitengela",
    ),
    "Thika": ("juja",),
    "Mombasa": ("nyali", "bamburi", "shanzu", "likoni", "diani", "mvita", "kisauni"),
}
PLACES = _labels(
    *CITIES,
    *((estate, city) for city, estates in ESTATES.items() for estate in estates),
)

# Car make mapping used by the make mart.
CAR_MAKES = _labels(
    "Toyota",
    "Nissan",
    "Mitsubishi",
    "Subaru",
    "Honda",
    "Mazda",
    "Isuzu",
    "Mercedes",
    "BMW",
    "Volkswagen",
    ("VW", "Volkswagen"),
    "Audi",
    "Ford",
    "Hyundai",
    "Kia",
    "Land Rover",
    ("Range Rover", "Land Rover"),
    "Peugeot",
    "Suzuki",
    "Jeep",
    "Lexus",
    "Volvo",
    "Renault",
    "Fiat",
    "Chevrolet",
    "Porsche",
    "Jaguar",
    "Mini",
    "SsangYong",
    "Tata",
    "Mahindra",
    "BYD",
    "Haval",
    "Great Wall",
    "Changan",
    "Foton",
)

# Extended make mapping, with separate labels for rare makes and sub-brands.
EXTENDED_CAR_MAKES = _labels(
    "Toyota",
    "Nissan",
    "Mitsubishi",
    "Subaru",
    "Honda",
    "Mazda",
    "Isuzu",
    "Mercedes",
    "BMW",
    "Volkswagen",
    "Audi",
    "Ford",
    "Hyundai",
    "Kia",
    "Land Rover",
    "Range Rover",
    "Peugeot",
    "Suzuki",
    "Jeep",
    "Lexus",
    "Volvo",
    "Fiat",
    "Renault",
    "Chevrolet",
    "Dodge",
    "Porsche",
    "Jaguar",
    "Mini",
    "Alfa",
    "Ssangyong",
    "Tata",
    "Mahindra",
    "BYD",
    "Great Wall",
    "Changan",
    "Lifan",
    "JAC",
    "Foton",
    "DFSK",
    "Haval",
)

# Phone brand mapping used by the phones report.
PHONE_BRANDS = _labels(
    "Samsung",
    "iPhone",
    ("Apple", "iPhone"),
    "Tecno",
    "Infinix",
    "Itel",
    "Huawei",
    "Xiaomi",
    ("Redmi", "Xiaomi"),
    "Nokia",
    "Oppo",
    "Vivo",
    "Realme",
    "Motorola",
)

# Extended brand mapping, with separate labels for rare brands and sub-brands.
EXTENDED_PHONE_BRANDS = _labels(
    "Samsung",
    "iPhone",
    ("Apple", "iPhone"),
    "Tecno",
    "Infinix",
    "Itel",
    "Huawei",
    "Xiaomi",
    "Redmi",
    "Nokia",
    "Motorola",
    "Oppo",
    "Vivo",
    "Realme",
    "OnePlus",
    "Google",
    "Sony",
    "LG",
    "HTC",
    "Lenovo",
    "Alcatel",
)
