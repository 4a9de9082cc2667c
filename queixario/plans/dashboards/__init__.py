"""Datasets for the complaint, ombudsman, risk and irregularity dashboards."""
