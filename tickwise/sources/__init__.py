"""Readers for the tick message topic, the landed tick files and the advice topic."""
