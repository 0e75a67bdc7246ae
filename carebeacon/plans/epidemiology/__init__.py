"""Analyses and models of the detections in the cohort."""
