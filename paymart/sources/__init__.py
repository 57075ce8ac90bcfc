"""Reading raw tables, storing models and exposing them to SQL."""
