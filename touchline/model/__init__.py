"""The tournament model: conformed dimensions and facts built from two independent sources."""
