"""The delivery-time model: MLlib pipeline, model store and model jobs."""
