"""Reports on traffic, sessions, users and how they browse."""
