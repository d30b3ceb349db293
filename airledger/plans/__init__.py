"""Pipeline jobs that keep a store up to date, from API responses to gold tables."""
