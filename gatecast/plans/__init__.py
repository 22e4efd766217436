"""Lazy DataFrame plans for the forecast evaluation and its underlying hourly facts."""
