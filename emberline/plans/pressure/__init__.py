"""Jobs for pressure table maintenance and lookups."""
