"""Classifier that predicts whether a station runs out of bikes from station, weather and weekday features."""
