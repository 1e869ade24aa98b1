"""Web analytics models built from tracked events: page views, sessions, users, channels and content."""
