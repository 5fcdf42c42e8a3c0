"""Business rules shared by all models, checks and reports."""

# Valid trip duration range: the minimum is inclusive and the maximum is exclusive.
# Shorter trips are false starts; longer ones are bikes that failed to dock.
MIN_TRIP_MINUTES = 1
MAX_TRIP_MINUTES = 120

# Station ids with these prefixes belong to neighbouring networks.
NEIGHBOUR_PREFIXES = ("JC", "HB")

# Two station ids with the same name are merged only if they are within this distance.
MAX_MERGE_DISTANCE_METRES = 100

# Earth radii: one for distances between locations, one for the published trip distance.
EARTH_RADIUS_METRES = 6_371_010.0
TRIP_SPHERE_RADIUS_KM = 6374.59574

# The accepted rider and bike types.
MEMBER = "member"
CASUAL = "casual"
CLASSIC_BIKE = "classic_bike"
ELECTRIC_BIKE = "electric_bike"
RIDER_TYPES = (MEMBER, CASUAL)
BIKE_TYPES = (CLASSIC_BIKE, ELECTRIC_BIKE)

# Relative tolerance between departures and arrivals. Electric bikes can be left outside a dock.
MAX_NET_FLOW_RATE = {CLASSIC_BIKE: 0.001, ELECTRIC_BIKE: 0.01}

# A station is added to the watchlist once a day's net flow reaches this percentage of capacity.
WATCHLIST_PERCENT = 10

# Stations report at least this often. Once a reading is older, the station's state is unknown.
MAX_READING_AGE_HOURS = 6

# Minimum time a station must stay empty or full to count as a service failure.
MIN_FAILURE_SECONDS = 3600
