"""Identity resolution: assigning anonymous activity to known users, and linking users across devices."""
