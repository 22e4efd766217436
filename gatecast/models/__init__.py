"""Models trained on historical forecast and production data.

Training and inference are separate functions, so a model can be persisted between them and is
never trained on the hours it is evaluated on.
"""
