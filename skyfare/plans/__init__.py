"""Query plans of the itinerary model and the reports built on it."""
