"""Banking survey analysis: encoding, segmentation, recommendations and prediction of demand for advice."""
