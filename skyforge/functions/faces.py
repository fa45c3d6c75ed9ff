"""Frontal-face detection for the image jobs.

The detector is a multi-scale Haar cascade (OpenCV's ``CascadeClassifier`` with
its stock frontal-face model), loaded once per task by the jobs.  Callers may
pass any other detector: a callable taking a grayscale ``uint8`` array and
returning ``(x, y, w, h)`` boxes.

Without OpenCV, :func:`load_detector` raises :class:`DetectorUnavailable`, which fails the job
instead of marking rows.
"""

from __future__ import annotations

import numpy as np


class DetectorUnavailable(RuntimeError):
    """No face detector library is installed."""


def to_gray(bgr: np.ndarray) -> np.ndarray:
    """BGR to 8-bit gray with the ITU-R BT.601 weights (0.299 R + 0.587 G + 0.114 B)."""
    b, g, r = (bgr[..., i].astype(np.float64) for i in range(3))
    return np.clip(np.rint(0.114 * b + 0.587 * g + 0.299 * r), 0, 255).astype(np.uint8)


class OpenCvCascadeDetector:
    """OpenCV's frontal-face Haar cascade with the given search settings."""

    def __init__(self, scale_factor: float = 1.1, min_neighbors: int = 5):
        import cv2

        self._cv2 = cv2
        self._cascade = cv2.CascadeClassifier(cv2.data.haarcascades + "haarcascade_frontalface_default.xml")
        self.scale_factor = scale_factor
        self.min_neighbors = min_neighbors

    def __call__(self, gray: np.ndarray):
        found = self._cascade.detectMultiScale(gray, scaleFactor=self.scale_factor, minNeighbors=self.min_neighbors)
        return [tuple(int(v) for v in box) for box in found]


def load_detector(scale_factor: float = 1.1, min_neighbors: int = 5):
    """OpenCV's cascade; without OpenCV an error, whatever the image."""
    try:
        return OpenCvCascadeDetector(scale_factor, min_neighbors)
    except ImportError as exc:
        raise DetectorUnavailable("face detection needs OpenCV (cv2), which is not installed") from exc
