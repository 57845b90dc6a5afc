"""Analyses and models beyond the dashboard: occupancy, comorbidity, entity resolution and risk."""
