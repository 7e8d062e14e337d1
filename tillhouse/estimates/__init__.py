"""Approximate analytics using sketches and sampling, trading a little accuracy for much lower cost."""
