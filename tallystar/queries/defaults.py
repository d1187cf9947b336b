"""Default parameters for the predefined queries."""

YEAR = 2025
PRIOR_YEAR = YEAR - 1
PACK_MONTH = "2025-11"
LEARN_THROUGH = "2025-09"
SEED = 42
PAGE_REGIONS = ("Norvask Coast", "Keshol Delta", "Velmir Highlands")
PAGE_CHANNELS = ("Online", "Retail")
