from hypothesis import settings

# Disable deadlines: the first call includes import overhead unrelated to the code under test.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
