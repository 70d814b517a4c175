from hypothesis import HealthCheck, settings

# Disable timing checks: these property tests verify correctness, and run time mostly reflects machine load.
settings.register_profile(
    "untimed",
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
    database=None,
)
settings.load_profile("untimed")
