from hypothesis import settings

# Disable deadlines: examples share the machine with a Spark session, so their timings are unreliable.
settings.register_profile(
    "beside_spark", deadline=None, database=None, derandomize=True
)
settings.load_profile("beside_spark")
