"""Reference implementation of the rod model, with a slow but simple fit to test against."""

import numpy as np

from runframe.schemas import ROD_SENSORS, double_fields

X = 0.0254 * np.array([4.3, 3.7, 3.1, 2.5, 0.9])
SIGMA = np.array([2.2, 2.2, 2.2, 2.2, 1.0])
K = 395.0
VALUES_PER_SENSOR = 9

PROFILE_SCHEMA = {
    "id": "bigint",
    "trial_id": "bigint",
    **double_fields(
        *ROD_SENSORS, *(f"x_{sensor}" for sensor in ROD_SENSORS), "k_mean", "k_first"
    ),
    **{f"n_{sensor}": "bigint" for sensor in ROD_SENSORS},
}


def temperatures(t_s: float, q_s: float, h_a: float, x: np.ndarray = X) -> np.ndarray:
    gradient, x_air = 10_000 * q_s / K, x - 0.0381
    if h_a == 0:
        return t_s + gradient * x
    m = np.sqrt(2 * h_a / (0.0047625 * K))
    excess_temp = t_s + 0.0381 * gradient - 25
    air_zone_temps = (
        25 + excess_temp * np.cosh(m * x_air) + gradient * np.sinh(m * x_air) / m
    )
    return np.where(x_air <= 0, t_s + gradient * x, air_zone_temps)


def stepped_temperatures(t_s: float, q_s: float, h_a: float, h_w: float) -> np.ndarray:
    """Integrate the fin equation numerically in small steps instead of using its closed form."""

    def build_transfer_matrix(
        length: float, loss_coeff: float, ambient_temp: float
    ) -> np.ndarray:
        m_squared = 2 * loss_coeff / (0.0047625 * K)
        step = (
            np.array([[0, 1, 0], [m_squared, 0, -m_squared * ambient_temp], [0, 0, 0]])
            * length
            / 2**13
        )
        return np.linalg.matrix_power(np.eye(3) + step + step @ step / 2, 2**13)

    initial_state = np.array([t_s, 10_000 * q_s / K, 1])
    zone_lengths = ((min(x, 0.0381), max(x - 0.0381, 0)) for x in X)
    final_states = (
        build_transfer_matrix(air_length, h_a, 25)
        @ build_transfer_matrix(water_length, h_w, 100)
        @ initial_state
        for water_length, air_length in zone_lengths
    )
    return np.array([temperature for temperature, *_ in final_states])


def make_profile(profile_id: int, means, trial_id: int = 1) -> dict:
    row = {"id": profile_id, "trial_id": trial_id, "k_mean": K, "k_first": K}
    for sensor, x, mean in zip(ROD_SENSORS, X, means, strict=True):
        row |= {sensor: mean, f"x_{sensor}": x, f"n_{sensor}": VALUES_PER_SENSOR}
    return row


def fit_at_fixed_loss(
    h_a: float, means: np.ndarray, model=temperatures
) -> tuple[float, float, float]:
    """Return the weighted least-squares cost, surface temperature and flux at a fixed side loss."""
    offset = model(0, 0, h_a)
    design_matrix = np.stack(
        [model(1, 0, h_a) - offset, model(0, 1, h_a) - offset], axis=1
    )
    (t_s, q_s), (cost,), *_ = np.linalg.lstsq(
        design_matrix / SIGMA[:, None], (means - offset) / SIGMA
    )
    return cost, t_s, q_s


def grid_search_shared_loss(runs: list[np.ndarray], model=temperatures) -> float:
    """Find the side loss that minimizes total cost across runs by coarse-to-fine grid search."""
    low, high = 0.0, 200.0
    for _ in range(6):
        grid = np.linspace(low, high, 41)
        best_index = np.argmin(
            [
                sum(fit_at_fixed_loss(h_a, means, model)[0] for means in runs)
                for h_a in grid
            ]
        )
        low = grid[max(best_index - 1, 0)]
        high = grid[min(best_index + 1, 40)]
    return grid[best_index]
